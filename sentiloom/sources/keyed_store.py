"""A table with a unique key that is merged into in place.

Rows lie in buckets by the hash of their key.  A merge compares the incoming rows
with the buckets they fall into, writes new versions of those buckets that really
change, and commits by naming, for every bucket, the folder with its current version:

* ``parts/<id>/bucket=<b>``: versions of buckets, one folder ``<id>`` for each merge;
* ``commits/version=<n>``: one row for each bucket and its part, written last.

A merge that fails before its commit leaves the table as it was and can simply be run
again.  Nothing is ever overwritten; folders that no recent commit names can be
removed by the operator of the store.  One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.session import materialize, path_exists

_COMMITS = "bucket INT, part STRING, version INT"
DIFFERENT = "NOT (new <=> old)"
LEAST_BUCKETS, ROWS_PER_BUCKET = 8, 2_000_000


class KeyedStore:
    """The table below ``root`` with the columns of ``schema`` and the unique, never null ``key``.

    ``buckets`` counts only when the table is first written to: choose it so that a bucket
    of the full-grown table has about a gigabyte, or leave it to the size of the first merge.
    ``fmt`` is the format of the table's files.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, buckets: int | None = None, fmt: str = "parquet"):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema
        self._new_buckets, self._fmt = buckets, fmt

    def _commit(self) -> tuple[int, dict[int, str | None]]:
        """The last version, 0 before the first merge, and the current part of each bucket."""
        if path_exists(self.spark, f"{self.root}/commits"):
            # Every commit names all buckets, so the newest entry of each belongs to the last one.
            newest = self.spark.read.schema(_COMMITS).parquet(f"{self.root}/commits").groupBy("bucket").agg(
                F.max("version").alias("version"), F.max_by("part", "version").alias("part")).collect()
            if newest:
                return newest[0]["version"], {r["bucket"]: r["part"] for r in newest}
        return 0, dict.fromkeys(range(self._new_buckets or 0))

    def _read(self, parts: dict[int, str | None], buckets=None) -> DataFrame:
        paths = [f"{self.root}/parts/{part}/bucket={b}" for b, part in parts.items() if part and (buckets is None or b in buckets)]
        reader = self.spark.read.schema(self.schema).format(self._fmt)
        return reader.load(paths) if paths else self.spark.createDataFrame([], self.schema)

    def rows(self) -> DataFrame:
        """The table as of its last merge."""
        return self._read(self._commit()[1])

    def buckets(self) -> dict[int, str | None]:
        """For each bucket the part that holds it; null if it is empty."""
        return self._commit()[1]

    def merge(self, incoming: DataFrame, replace_when: str | None = None) -> DataFrame:
        """Add rows with new keys; returns the rows that were added or replaced.

        A stored row stays unless the SQL condition ``replace_when`` holds for the structs
        ``old`` and ``new``.  Of incoming rows that repeat a key, the smallest in the order of
        the columns counts.  Raises ``ValueError`` if a row has no key.
        """
        version, parts = self._commit()
        columns = self.spark.createDataFrame([], self.schema).columns
        single = incoming.select(*columns).groupBy(self.key).agg(F.min(F.struct(*columns)).alias("_row")).select("_row.*")
        arrived = materialize(single, "arrived_rows")
        parts = parts or dict.fromkeys(range(LEAST_BUCKETS + arrived.count() // ROWS_PER_BUCKET))
        bucket = F.when(F.col(self.key).isNotNull(), F.pmod(F.xxhash64(self.key), F.lit(len(parts)))).cast("int")
        arrived = arrived.withColumn("_bucket", bucket)
        met = {r["_bucket"] for r in arrived.select("_bucket").distinct().collect()}
        if None in met:
            raise ValueError(f"rows to merge have no {self.key}")

        if not any(parts[b] for b in met):
            changes, touched = arrived, met
        else:
            changes = self._changes(arrived, self._read(parts, met), columns, replace_when)
            touched = {r["_bucket"] for r in changes.select("_bucket").distinct().collect()}
        if touched:
            kept = self._read(parts, touched).join(changes.select(self.key), self.key, "left_anti").select(*columns)
            part = uuid.uuid4().hex
            # Rebalancing cuts the files of a bucket by size, so a large one is not written by a single task.
            kept.unionByName(changes.select(*columns)).withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy(
                "bucket").format(self._fmt).save(f"{self.root}/parts/{part}")
            entries = [(b, part if b in touched else held) for b, held in parts.items()]
            self.spark.createDataFrame(entries, "bucket INT, part STRING").coalesce(1).write.mode("append").parquet(
                f"{self.root}/commits/version={version + 1}")
        return changes.select(*columns)

    def _changes(self, arrived: DataFrame, stored: DataFrame, columns: list[str], replace_when: str | None) -> DataFrame:
        """Of the arrived rows, those with a new key and those that replace a stored row."""
        old = stored.select(F.col(self.key).alias("_key"), F.struct(*columns).alias("old"))
        pairs = arrived.withColumn("new", F.struct(*columns)).join(old, F.col(self.key) == F.col("_key"), "left")
        wins = F.col("_key").isNull() if replace_when is None else F.col("_key").isNull() | F.expr(replace_when)
        return materialize(pairs.filter(wins).select("_bucket", *columns), "changed_rows")
