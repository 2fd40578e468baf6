"""Assessment and cleaning operators against the SQL stating their results."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import assess, clean

from .sqlcheck import assert_same, duck


def _events(spark, folder):
    return spark.read.parquet(os.path.join(folder, "event_records.parquet"))


CASES = [
    ("validate_range", lambda df: assess.validate_range(df), assess.VALIDATE_RANGE_SQL),
    ("validate_domain", lambda df: assess.validate_domain(df), assess.VALIDATE_DOMAIN_SQL),
    ("amount_formats", lambda df: assess.amount_formats(df), assess.AMOUNT_FORMATS_SQL),
    ("composite_duplicates", lambda df: assess.composite_duplicates(df), assess.COMPOSITE_DUPLICATES_SQL),
    ("dedup_by_key", lambda df: clean.dedup_by_key(df), clean.DEDUP_BY_KEY_SQL),
    ("drop_unusable", lambda df: clean.drop_unusable(df), clean.DROP_UNUSABLE_SQL),
    ("repair_confidence", lambda df: clean.repair_confidence(df).withColumnRenamed("audit_confidence_changed", "changed"),
     clean.REPAIR_CONFIDENCE_SQL),
    ("row_quality_score", lambda df: clean.row_quality_score(df), clean.ROW_QUALITY_SCORE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, data_dir, scale, name, op, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(op(_events(spark, folder)), folder, sql)


def test_dedup_by_key_handles_null_group(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    kept = clean.dedup_by_key(_events(spark, folder))
    _, expected = duck(folder, "SELECT count(DISTINCT coalesce(event_id, '\\u0001null')) FROM event_records")
    assert kept.count() == expected[0][0]
    assert kept.filter(F.col("event_id").isNull()).count() <= 1
