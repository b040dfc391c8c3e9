"""Runs of letters and digits with their code-point offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def letter_digit_runs(texts: DataFrame, min_symbols: int | None = None) -> DataFrame:
    """``(doc_id, token, start)`` for every maximal run of letters and digits of each text.

    With ``min_symbols``, each character of a maximal run of at least so many other
    characters is a token too.

    Spark's regex functions return matches without positions, so the runs are
    found per document in Arrow batches with Python's ``regex``; Python string
    indexes count code points, as Spark's do.  The task is a map over the text
    partitions and adds no shuffle.
    """
    import pandas as pd

    def cut(batches):
        import regex

        pattern = regex.compile(r"[\p{L}\p{Nd}]+" + (rf"|([^\p{{L}}\p{{Nd}}]{{{min_symbols},}})" if min_symbols else "|(?!)()"))
        for pdf in batches:
            docs, toks, starts = [], [], []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                if text is None:
                    continue
                for m in pattern.finditer(text):
                    found = m.group(1) or (m.group(0),)
                    docs.extend([doc_id] * len(found))
                    toks.extend(found)
                    starts.extend(range(m.start(), m.start() + len(found)))
            yield pd.DataFrame({"doc_id": docs, "token": toks, "start": pd.array(starts, dtype="int64")})

    return texts.select("doc_id", "text").mapInPandas(cut, "doc_id string, token string, start bigint")
