"""Hourly fetch outcomes over files that land out of order."""

from datetime import datetime, timedelta

from spanscope.streaming import fetch_outcomes
from spanscope.streaming.common import FETCH_SCHEMA, parquet_stream


def test_late_files_and_late_copies_count_once(spark, tmp_path):
    landing, out, state = (str(tmp_path / name) for name in ("landing", "out", "state"))
    noon = datetime(2026, 1, 5, 12)

    def land(fetch_id, hours):
        row = {"fetch_id": fetch_id, "doc_id": "1", "fetched_at": noon, "landed_at": noon + timedelta(hours=hours),
               "http_status": 200, "error": None, "xml": "<collection/>"}
        rows = spark.createDataFrame([row], FETCH_SCHEMA)
        rows.write.mode("append").parquet(landing)
        stream = parquet_stream(spark, landing, FETCH_SCHEMA, files_per_trigger=1)
        query = fetch_outcomes.start_hourly_outcomes(stream, out, state)
        query.processAllAvailable()
        query.stop()

    for fetch_id, hours in [(1, 0), (2, 30), (3, 22), (1, 60), (4, 1)]:
        land(fetch_id, hours)
    assert [(r.fetches, r.succeeded, r.failed) for r in fetch_outcomes.hourly_outcomes(spark, out).collect()] == [(4, 4, 0)]
