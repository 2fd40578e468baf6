"""Events that are delivered again within the window are dropped, across batches, stops and replays."""

from datetime import datetime, timedelta, timezone

from tidemark.streaming.jobs import _not_redelivered, start_redelivery_filter

DAY = datetime(2025, 6, 1, tzinfo=timezone.utc)
SCHEMA = "ord long, event_id string, ingested_at timestamp"


def _rows(spark, *rows):
    return spark.createDataFrame([(o, e, DAY + timedelta(days=d)) for o, e, d in rows], SCHEMA)


def test_dropped_rows_count_as_arrivals(spark):
    batch = _rows(spark, (1, "a", 0), (2, "a", 6), (3, "a", 12), (4, "a", 20), (5, "b", 1), (6, "b", 8), (7, "b", 15.5))
    assert {r.ord for r in _not_redelivered(batch, None, timedelta(days=7)).collect()} == {1, 4, 5, 7}
    earlier = _rows(spark, (0, "a", -7), (0, "b", -7))
    assert {r.ord for r in _not_redelivered(batch, earlier, timedelta(days=7)).collect()} == {4, 5, 7}


def test_batches_and_restarts_lose_and_repeat_nothing(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    batches = [[(1, "a", 0), (2, None, 0), (3, "", 0), (4, "b", 0)], [(5, "a", 5), (6, None, 5), (7, "c", 5)], [(8, "a", 12), (9, "b", 12), (10, "", 12), (11, "c", 13)]]
    for rows in batches:
        _rows(spark, *rows).write.mode("append").parquet(source)
        for _ in range(2):  # the second start finds nothing new
            start_redelivery_filter(spark.readStream.schema(SCHEMA).parquet(source), out, checkpoint).awaitTermination()
    assert sorted(r.ord for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 6, 7, 9, 10, 11]
    # Every batch leaves one row for each of its ids, which later batches read instead of a state for each id.
    assert spark.read.parquet(f"{checkpoint}/arrivals").count() == 7
