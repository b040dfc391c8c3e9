"""Models learned from the layers with Spark ML: entity types, word vectors, topics."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.functions.text import covered_text
from spanscope.plans.common import entities, sections, sentences, texts
from spanscope.tables import work_dir

HELD_OUT_BUCKETS = 5


def _shape(col) -> F.Column:
    """A surface form's shape: upper-case letters as A, lower-case as a, digits as 0."""
    s = F.regexp_replace(col, r"\p{Lu}", "A")
    s = F.regexp_replace(s, r"\p{Ll}", "a")
    return F.regexp_replace(s, r"\p{Nd}", "0")


def entity_type_classifier(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Predict a surface form's entity type from its characters, with about a fifth of forms held out.

    Forms are distinct decoded ``orig`` values, labelled with their most frequent
    type (ties to the smaller type).  The held-out fifth is chosen by a hash of the
    form, blind to labels.  Features are hashed character 1- to 3-grams of the
    lower-cased form and of its shape (``Aa0``), plus its length; a multinomial
    logistic regression is trained on the remaining forms and predicts them all.
    """
    rows = entities(spark, data_dir).select(property_value("other", "orig").alias("form"), "annot_type").where(F.col("form").isNotNull())
    per = rows.groupBy("form", "annot_type").agg(F.count(F.lit(1)).alias("n"))
    labelled = per.groupBy("form").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "annot_type")).alias("b")).select(
        "form", F.col("b.annot_type").alias("label")
    )
    data = labelled.withColumn("held_out", F.pmod(F.xxhash64("form"), F.lit(HELD_OUT_BUCKETS)) == 0)
    chars = F.split(F.concat(F.lit("^"), F.lower("form"), F.lit("$")), "")
    shape = F.split(F.concat(F.lit("^"), _shape(F.col("form")), F.lit("$")), "")
    data = data.withColumn("c1", chars).withColumn("s1", shape).withColumn("len", F.array(F.least(F.length("form"), F.lit(40)).cast("double")))
    stages = [
        NGram(n=2, inputCol="c1", outputCol="c2"), NGram(n=3, inputCol="c1", outputCol="c3"),
        NGram(n=2, inputCol="s1", outputCol="s2"), NGram(n=3, inputCol="s1", outputCol="s3"),
    ]
    for name in ("c1", "c2", "c3", "s1", "s2", "s3"):
        stages.append(HashingTF(inputCol=name, outputCol=f"h_{name}", numFeatures=1 << 14))
    data = data.withColumn("len_v", F.col("len"))
    from pyspark.ml.functions import array_to_vector

    data = data.withColumn("len_v", array_to_vector("len"))
    stages.append(VectorAssembler(inputCols=[f"h_{n}" for n in ("c1", "c2", "c3", "s1", "s2", "s3")] + ["len_v"], outputCol="features"))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    stages.append(indexer)
    stages.append(LogisticRegression(featuresCol="features", labelCol="y", maxIter=25, regParam=1e-4, family="multinomial"))
    model = Pipeline(stages=stages).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    labels = model.stages[-2].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored).select("form", "label", "predicted", "held_out")


def _sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    sents = sentences(spark, data_dir).select("doc_id", "start_offset", "end_offset").dropDuplicates()
    ents = entities(spark, data_dir).select(
        "doc_id", "start_offset", "end_offset", F.lower(property_value("other", "orig")).alias("form")
    ).where(F.col("form").isNotNull())
    j = sents.join(texts(spark, data_dir), "doc_id")
    words = j.select(
        "doc_id", F.col("start_offset").alias("s"), F.col("end_offset").alias("e"),
        F.regexp_extract_all(F.lower(covered_text("text", "start_offset", "end_offset")), F.lit(r"[\p{L}\p{Nd}]+"), 0).alias("words"),
    )
    # each mention adds its whole surface form as one token to its sentence
    from spanscope.operators.spans import spans_in_scope

    forms = spans_in_scope(ents.withColumn("annot_set", F.lit("x")).withColumn("annot_type", F.lit("x")).withColumn("annot_id", F.lit(0)),
                           sents, "m_")
    forms = forms.groupBy("doc_id", F.col("scope_start").alias("s"), F.col("scope_end").alias("e")).agg(
        F.collect_list(F.concat(F.lit("ent:"), F.regexp_replace("m_form", r"\s+", "_"))).alias("forms")
    )
    return words.join(forms, ["doc_id", "s", "e"], "left").select(
        F.concat(F.col("words"), F.coalesce(F.col("forms"), F.array().cast("array<string>"))).alias("tokens")
    )


def term_embeddings(
    spark: SparkSession, data_dir: str, size: int = 32, min_count: int = 1, seed: int = 7, passes: int = 3
) -> DataFrame:
    """Word2Vec vectors of words and entity surface forms learned from the corpus sentences.

    A sentence contributes its lower-cased words and, as single tokens prefixed
    ``ent:``, the surface forms of the mentions inside it.  The vocabulary is held in
    memory; raise ``min_count`` for a corpus with very many rare words.  Output:
    ``term, kind ('word' or 'entity'), vector``.  The tokens are read several times, so they are
    written to the shared work folder first.
    """
    path = work_dir(spark, "sentence-tokens")
    _sentence_tokens(spark, data_dir).write.parquet(path)
    tokens = spark.read.parquet(path)
    # Parts train side by side and are averaged after each of the passes, whose number is fixed.
    parts = 1 + tokens.count() // 200_000
    word2vec = Word2Vec(vectorSize=size, minCount=min_count, inputCol="tokens", outputCol="v", seed=seed)
    model = word2vec.setNumPartitions(parts).setMaxIter(passes).fit(tokens)
    vecs = model.getVectors()
    is_ent = F.col("word").startswith("ent:")
    return vecs.select(
        F.when(is_ent, F.substring("word", 5, 1 << 20)).otherwise(F.col("word")).alias("term"),
        F.when(is_ent, "entity").otherwise("word").alias("kind"),
        vector_to_array("vector").alias("vector"),
    )


def abstract_topics(
    spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 20, seed: int = 7, vocabulary: int = 1 << 20
) -> DataFrame:
    """Latent Dirichlet allocation over abstract words; each document's topic mixture.

    Abstracts are the text under each document's abstract span; words are lower-cased
    runs of letters.  The model, which is held in memory, knows the ``vocabulary`` most frequent ones.  Output:
    ``doc_id, topic (most likely), mixture (array of k weights)``.  The words are read several
    times, so they are written to the shared work folder first.
    """
    abstracts = sections(spark, data_dir).where(F.col("annot_type") == "abstract").select("doc_id", "start_offset", "end_offset").dropDuplicates(["doc_id"])
    j = abstracts.join(texts(spark, data_dir), "doc_id").select(
        "doc_id", F.regexp_extract_all(F.lower(covered_text("text", "start_offset", "end_offset")), F.lit(r"\p{L}+"), 0).alias("words")
    )
    path = work_dir(spark, "abstract-words")
    j.write.parquet(path)
    j = spark.read.parquet(path)
    cv = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, minDF=1.0).fit(j)
    bags = cv.transform(j).select("doc_id", "features").persist()
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features").fit(bags)
    mix = lda.transform(bags).select("doc_id", vector_to_array("topicDistribution").alias("mixture"))
    return mix.select(
        "doc_id", F.array_position(F.col("mixture"), F.array_max("mixture")).cast("int").alias("topic"), "mixture"
    ).withColumn("topic", F.col("topic") - 1)
