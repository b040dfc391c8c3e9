"""Fetched XML responses: the current version of each document, and fetching itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def successful(fetches: DataFrame) -> DataFrame:
    """Rows with HTTP status 200 and a non-empty payload."""
    return fetches.where((F.col("http_status") == 200) & F.col("xml").isNotNull() & (F.length("xml") > 0))


def current_fetches(fetches: DataFrame, keep_xml: bool = False) -> DataFrame:
    """Each document's current fetch: its latest successful row by ``fetched_at``.

    Ties go to the larger ``fetch_id``; redelivered copies are the same row.  Arrival
    time does not matter, so a late-landing older fetch never replaces a newer one.
    ``n_fetches`` counts the document's distinct fetch ids of any status.
    The choice is a partial aggregation, so a document fetched very often does
    not gather its rows in one task.
    """
    order = F.struct("fetched_at", "fetch_id")
    best = successful(fetches).groupBy("doc_id").agg(
        F.max(order).alias("_best"), *([F.max_by("xml", order).alias("xml")] if keep_xml else [])
    )
    tries = fetches.groupBy("doc_id").agg(F.count_distinct("fetch_id").alias("n_fetches"))
    out = best.join(tries, "doc_id", "inner").select(
        "doc_id", F.col("_best.fetch_id").alias("fetch_id"), F.col("_best.fetched_at").alias("fetched_at"),
        "n_fetches", *(["xml"] if keep_xml else []),
    )
    return out


def latest_attempt(fetches: DataFrame) -> DataFrame:
    """Each document's latest row of any status, with its distinct attempts."""
    order = F.struct("fetched_at", "fetch_id")
    return fetches.groupBy("doc_id").agg(
        F.max_by("error", order).alias("last_error"),
        F.count_distinct("fetch_id").alias("attempts"),
        F.max(((F.col("http_status") == 200) & F.col("xml").isNotNull() & (F.length("xml") > 0)).cast("int")).alias("_ok"),
    )


def fetch_documents(
    keys: DataFrame,
    fetch: Callable[[str], tuple[int | None, str | None]],
    parallelism: int = 4,
) -> DataFrame:
    """Retrieve one XML payload per key in parallel; a failure marks that key and the job goes on.

    ``fetch(key)`` is the transport supplied by the caller; it returns
    ``(http_status, body)`` and may raise.  Keys are spread over ``parallelism``
    tasks, so that many requests run at once without more than the service allows.
    Output: ``doc_id, http_status, xml, status ('S' or 'F'), error``.  Land the
    result as a table before using it, so that a recomputation does not refetch.
    """
    import pandas as pd

    def run(batches):
        for pdf in batches:
            statuses, bodies, marks, errors = [], [], [], []
            for key in pdf["doc_id"]:
                try:
                    code, body = fetch(key)
                    ok = code == 200 and bool(body)
                    statuses.append(code)
                    bodies.append(body)
                    marks.append("S" if ok else "F")
                    errors.append(None if ok else f"http status {code}" if code != 200 else "empty body")
                except Exception as exc:
                    statuses.append(None)
                    bodies.append(None)
                    marks.append("F")
                    errors.append(f"{type(exc).__name__}: {exc}" or "transport error")
            yield pd.DataFrame(
                {"doc_id": pdf["doc_id"], "http_status": pd.array(statuses, dtype="Int32"),
                 "xml": bodies, "status": marks, "error": errors}
            )

    return keys.select("doc_id").repartition(parallelism, "doc_id").mapInPandas(
        run, "doc_id string, http_status int, xml string, status string, error string"
    )
