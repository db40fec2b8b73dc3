"""Stored tables that streaming batches add to, in buckets of their key.

Every micro-batch writes its rows to a folder of its own, so a batch that runs again after a
stop replaces just its own rows.  Rows lie in folders by bucket, and a batch reads only the buckets that its
keys fall into.  Every few batches the table is merged into a new folder, from which
later batches start, so that readers never open more than those few.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.session import stable_path

#: Batches after which a table is merged.
MERGE_EVERY = 16


@dataclass
class StoredTable:
    """Rows of ``schema`` under ``path``; ``merge`` reduces all rows stored for a key, with their ``batch``, to those that count."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = 32

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of one micro-batch, in place of those of an earlier try."""
        self._write(rows, f"{self.path}/added/batch={batch}")
        if batch % MERGE_EVERY == MERGE_EVERY - 1:
            self._write(self._merged(batch - MERGE_EVERY, batch), f"{self.path}/merged/batch={batch}")

    def read(self, batch: int | None = None, touched: DataFrame | None = None) -> DataFrame:
        """What counts after ``batch`` (by default the last), for the keys in ``touched`` if given."""
        if batch is None:
            batch = self._stored("added").agg(F.max("batch")).first()[0]
            if batch is None:
                return self.merge(self._stored("added"))
        base = (batch + 1) // MERGE_EVERY * MERGE_EVERY - 1
        if touched is None:
            return self._merged(base, batch)
        used = [r.bucket for r in touched.select(self._bucket()).distinct().collect()]
        return self._merged(base, batch, used).join(touched, list(self.key), "left_semi")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.select("*", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)

    def _merged(self, base: int, batch: int, buckets: list[int] | None = None) -> DataFrame:
        added = self._stored("added").where((F.col("batch") > base) & (F.col("batch") <= batch))
        rows = added if base < 0 else added.unionByName(self._stored("merged").where(F.col("batch") == base))
        return self.merge(rows if buckets is None else rows.where(F.col("bucket").isin(buckets)))

    def _stored(self, part: str) -> DataFrame:
        schema = f"{self.schema}, batch bigint, bucket int"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)


def state_folder(spark: SparkSession, job: str, root: str, inputs: Sequence[str]) -> str:
    """The folder where ``job`` goes on from its last run over the files under ``inputs``.

    Streams read a file once.  If a file from an earlier run has changed or gone, the input is a new one and
    gets a new folder; added files alone don't change it.
    """
    folder = stable_path(spark, job, root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(inputs)).select("path", "length", F.unix_millis("modificationTime").alias("modified"))
    runs = StoredTable(spark, f"{folder}/inputs", "path string, length bigint, modified bigint, generation int", ["path"], lambda rows: rows, buckets=1)
    past = runs._stored("added")
    last = past.agg(F.max(F.struct("batch", "generation")).alias("run")).first().run
    if last is None:
        run, generation = 0, 0
    else:
        changed = not past.where(F.col("batch") == last.batch).select(files.columns).exceptAll(files).isEmpty()
        run, generation = last.batch + 1, last.generation + changed
    runs._write(files.withColumn("generation", F.lit(generation)), f"{runs.path}/added/batch={run}")
    return f"{folder}/state-{generation}"
