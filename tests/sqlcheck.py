"""Run result SQL in DuckDB over a folder's Parquet tables and compare with Spark rows."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same(spark_df, folder, sql):
    cols, expected = duck(folder, sql)
    got = spark_df.select(*cols).collect()
    assert rows(got) == rows(expected)
