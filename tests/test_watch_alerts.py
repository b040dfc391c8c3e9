"""Alerts across batches, redelivered rows and a stop in the middle of a batch."""

from datetime import datetime, timedelta

import pytest

from spanscope.streaming import watch_alerts
from spanscope.streaming.common import FETCH_SCHEMA, parquet_stream

START = datetime(2026, 1, 5)


def fetch(number: int, doc_id: str, *identifiers: str, minute: int | None = None, status: int = 200) -> tuple:
    """A fetch row with a made-up document that mentions ``identifiers``."""
    mentions = "".join(
        f'<annotation id="{i}"><infon key="identifier">{name}</infon><infon key="type">Gene</infon><location offset="0" length="1"/><text>A</text></annotation>'
        for i, name in enumerate(identifiers)
    )
    xml = (
        f"<collection><document><id>{doc_id}</id><passage><infon key=\"type\">title</infon><offset>0</offset><text>A b.</text>{mentions}"
        "</passage></document></collection>"
    )
    landed = START + timedelta(minutes=number if minute is None else minute)
    return number, doc_id, START, landed, status, None, xml


BATCHES = [
    [fetch(1, "d1", "7", "7"), fetch(5, "d2", "7;8"), fetch(4, "d3", "8", minute=3), fetch(3, "d3", "8")],
    [fetch(1, "d1", "7", "7"), fetch(6, "d1", "7", "8"), fetch(7, "d4", "7", status=500), fetch(8, "d4", "9")],
    [fetch(9, "d4", "7"), fetch(10, "d3"), fetch(11, "d1", "8")],
]
EXPECTED = [("7", "d1", 1), ("7", "d4", 9), ("8", "d1", 6), ("8", "d3", 3)]


@pytest.mark.parametrize("stop", [False, True])
def test_each_pair_alerts_once(spark, tmp_path, monkeypatch, stop):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))

    def run():
        query = watch_alerts.start_watch_alerts(parquet_stream(spark, landing, FETCH_SCHEMA, 1), out, checkpoint, ids=["7", "8"])
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    for number, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, FETCH_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if stop and number == 1:
            write = watch_alerts.write_epoch

            def stops_after_writing(*args):
                write(*args)
                raise InterruptedError

            monkeypatch.setattr(watch_alerts, "write_epoch", stops_after_writing)
            with pytest.raises(Exception, match="InterruptedError"):
                run()
            monkeypatch.undo()
        run()
    found = watch_alerts.watch_alerts(spark, out).collect()
    assert sorted((row.identifier, row.doc_id, row.fetch_id) for row in found) == EXPECTED
    assert all(row.landed_at == START + timedelta(minutes=row.fetch_id) for row in found)
