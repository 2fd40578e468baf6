"""Tables kept in buckets of a key, so that a merge writes only the buckets it touches.

::

    <path>/data/table_version=<id>/table_bucket=<n>/   the rows of a bucket, as one merge wrote them
    <path>/commits/merge=<number>-<id>/                for each bucket, the version that counts

A merge writes new versions of its buckets and then one small commit file. Readers
follow the newest commit, so a merge that stops halfway leaves the table as it was,
and files of untouched buckets are never written again. Merges must not overlap.
Older versions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_stored

_COMMIT = "bucket int, version string, buckets int, mark string"


@dataclass
class _State:
    """The newest commit: the version of each bucket that has rows, and a mark of what has been merged."""

    number: int = 0
    buckets: int = 0
    mark: str | None = None
    versions: dict[int, str] = field(default_factory=dict)


class BucketedTable:
    """A table at ``path``, split by a hash of the column ``key``. ``buckets`` counts when the first rows arrive."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def _state(self) -> _State:
        commits = read_stored(self.spark, f"{self.path}/commits")
        if commits is None:
            return _State(buckets=self.buckets)
        number = F.split(F.col("merge"), "-")[0].cast("int")
        rows = commits.withColumn("number", number)
        newest = rows.agg(F.max(F.struct("number", "merge"))).first()[0]
        found = rows.where(F.col("merge") == newest["merge"]).collect()  # a row for each bucket
        return _State(newest["number"], found[0].buckets, found[0].mark, {r.bucket: r.version for r in found if r.version})

    def _read(self, versions: dict[int, str]) -> DataFrame | None:
        if not versions:
            return None
        paths = [f"{self.path}/data/table_version={v}/table_bucket={b}" for b, v in sorted(versions.items())]
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*paths).drop("table_version", "table_bucket")

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The rows of some or all buckets as of the newest commit; None if there are none."""
        return self._read({b: v for b, v in self._state().versions.items() if buckets is None or b in buckets})

    def bucket(self) -> Column:
        """The bucket of a row, by its key."""
        return F.pmod(F.xxhash64(self.key), F.lit(self._state().buckets)).cast("int")

    def mark(self) -> str | None:
        """What the last merge noted."""
        return self._state().mark

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame | None, DataFrame], DataFrame], mark: str | None = None) -> list[int]:
        """Replace the buckets that hold keys of ``batch`` by ``merged(their rows, batch)``; returns their numbers.

        ``merged`` gets None where the buckets are new. It must keep the rows of keys that are not in ``batch``.
        """
        state = self._state()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(state.buckets)).cast("int")
        touched = sorted(r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect())
        if not touched and mark == state.mark:
            return []
        versions = dict(state.versions)
        if touched:
            rows = merged(self._read({b: v for b, v in versions.items() if b in touched}), batch)
            version = uuid.uuid4().hex
            target = f"{self.path}/data/table_version={version}"
            rows.withColumn("table_bucket", bucket).hint("rebalance", "table_bucket").write.partitionBy("table_bucket").parquet(target)
            written = self.spark.read.parquet(target).select(F.col("table_bucket").alias("bucket")).distinct().collect()
            versions = {b: v for b, v in versions.items() if b not in touched} | {r.bucket: version for r in written}
        commit = [(b, v, state.buckets, mark) for b, v in versions.items()] or [(None, None, state.buckets, mark)]
        name = f"merge={state.number + 1:08d}-{uuid.uuid4().hex}"
        self.spark.createDataFrame(commit, _COMMIT).coalesce(1).write.parquet(f"{self.path}/commits/{name}")
        return touched
