"""Topics of abstracts whose words come from two separate lists."""

import random

from spanscope.plans.learning import abstract_topics
from spanscope.schema import STORED_SCHEMA


def test_separate_word_lists_are_separate_topics(spark, tmp_path):
    rnd = random.Random(2)
    lists = ["ab cd ef gh ij kl".split(), "mn op qr st uv wx".split()]
    texts = [(f"d{i}", " ".join(rnd.choices(lists[i % 2], k=40))) for i in range(60)]
    sections = [(doc, "s", "abstract", 0, len(text), 1, None) for doc, text in texts]
    spark.createDataFrame(texts, "doc_id string, text string").write.parquet(f"{tmp_path}/doc_texts.parquet")
    spark.createDataFrame(sections, STORED_SCHEMA).write.parquet(f"{tmp_path}/section_spans.parquet")
    rows = abstract_topics(spark, str(tmp_path), k=2, max_iter=60).collect()
    assert len(rows) == 60
    topics = [{row.topic for row in rows if int(row.doc_id[1:]) % 2 == half} for half in (0, 1)]
    assert sorted(map(sorted, topics)) == [[0], [1]]
    assert all(abs(sum(row.mixture) - 1) < 1e-6 for row in rows)
