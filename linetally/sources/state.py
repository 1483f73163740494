"""Stored tables that change batch by batch, safely across restarts.

Without a transactional table format, a job keeps its own commit log: a Parquet table
to which each batch appends one file, after all its data is written. That file names the
folders the batch wrote and the input files it covers, so several tables change together
or not at all. A run stopped half-way leaves folders that nobody reads; a rerun of a committed
batch is skipped, and a restarted job resumes after the last commit. Every folder gets a
unique name, so nothing is ever overwritten or deleted.

* :class:`VersionedTable` is split into parts by a hash of its keys; a batch merges its rows
  into the parts that they touch and leaves the others alone.
* :class:`UpdateLog` holds the rows that each batch adds or changes; with keys, the table is the
  latest value of each (what a streaming aggregation in update mode emits), or what a given function
  makes of all of them, such as a sum. Older updates are
  merged now and then, so a reader opens few folders however many batches there were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# since to seq: the batches that a folder holds.
_FOLDER = "batch string, seq long, table string, part int, since long, path string"
_COMMIT = f"{_FOLDER}, file_path string"

#: Folders of like size that are merged into one.
MERGED = 8


class _CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_commits"

    def rows(self) -> DataFrame:
        reader = self.spark.read.schema(_COMMIT)
        try:
            return reader.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT)

    def holds(self, batch: str) -> bool:
        return not self.rows().where(F.col("batch") == batch).isEmpty()

    def batches(self) -> list[str]:
        rows = self.rows().where("batch is not null").groupBy("batch").agg(F.min("seq").alias("seq"))
        return [r.batch for r in rows.orderBy("seq").collect()]

    def folders(self, table: str) -> list[Row]:
        """The folders that make up a table, by part and age. Those that a later one covers are left out."""
        before = Window.partitionBy("part").orderBy("since", F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
        rows = self.rows().where((F.col("table") == table) & F.col("path").isNotNull())
        live = rows.withColumn("covered", F.max("seq").over(before)).where("covered is null or covered < seq")
        return live.orderBy("part", "since").collect()

    def next_seq(self) -> int:
        return (self.rows().agg(F.max("seq")).first()[0] or 0) + 1

    def files(self) -> DataFrame:
        """The input files of the committed batches: file_path."""
        return self.rows().where("file_path is not null").select("file_path")

    def commit(self, batch: str | None, seq: int, folders: list[tuple], files: DataFrame | None = None) -> None:
        """Append one file that commits all ``folders`` (table, part, since, path) and ``files`` at once."""
        # Without folders or files, a bare row still commits the batch.
        found = [(batch, seq, *f) for f in folders] or [(batch, seq, None, None, None, None)]
        rows = self.spark.createDataFrame(found, _FOLDER).withColumn("file_path", F.lit(None).cast("string"))
        if files is not None:
            named = files.select(F.lit(batch).alias("batch"), F.lit(seq).cast("long").alias("seq"), "file_path")
            rows = rows.unionByName(named, allowMissingColumns=True)
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def new_path(self, table: str, seq: int) -> str:
        # Partitioned tables are read from several folders at once, so these are named like partitions.
        return f"{self.root}/{table}/run={seq:08d}-{uuid.uuid4().hex}"


class VersionedTable:
    """A keyed table in parts, each stored whole whenever a batch changes it.

    parts: fixed for the life of a table; choose it so that a task can hold a part.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], parts: int = 16):
        self.spark = spark
        self.schema = schema
        self.parts = parts
        self.part = F.pmod(F.hash(*keys), F.lit(parts))
        self.log = _CommitLog(spark, root)

    def committed_batches(self) -> list[str]:
        return self.log.batches()

    def committed_files(self) -> DataFrame:
        """The input files of all committed batches: file_path."""
        return self.log.files()

    def _read(self, folders: Sequence[Row]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f.path for f in folders])

    def current(self) -> DataFrame:
        """The table as of the last committed batch (empty before the first)."""
        return self._read(self.log.folders("versions"))

    def apply(
        self, batch: str, new: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], files: DataFrame,
        others: Mapping[str, DataFrame] | None = None,
    ) -> bool:
        """Merge the rows ``new`` of a batch into the parts that hold their keys, and commit them with the input files.

        merge: from the current rows of these parts and the new ones to those that replace them.
        others: rows to append to :class:`UpdateLog` tables of the same folder, in the same commit.
        A batch already committed is skipped; returns whether it was applied.
        """
        if self.log.holds(batch):
            return False
        seq = self.log.next_seq()
        arrived = self.log.new_path("arrived", seq)
        new.withColumn("part", self.part).write.partitionBy("part").parquet(arrived)
        schema = f"{self.schema}, part int"
        stored = self.spark.read.schema(schema).parquet(arrived)
        touched = {r.part for r in stored.select("part").distinct().collect()}  # at most one row a part
        folders = []
        if touched:
            current = self._read([f for f in self.log.folders("versions") if f.part in touched])
            path = self.log.new_path("versions", seq)
            merged = merge(current, stored.drop("part")).withColumn("part", self.part)
            merged.repartition("part").write.partitionBy("part").parquet(path)
            # A later version covers the whole history of its part.
            folders = [("versions", part, 0, f"{path}/part={part}") for part in sorted(touched)]
        for table, rows in (others or {}).items():
            path = self.log.new_path(table, seq)
            rows.withColumn("_seq", F.lit(seq).cast("long")).write.parquet(path)
            folders.append((table, None, seq, path))
        self.log.commit(batch, seq, folders, files)
        return True


class UpdateLog:
    """A table stored as the updates of each batch; with ``keys``, the latest update of a key wins.

    A batch holds at most one row a key. merge: makes one row a key out of the rows of several batches, in place
    of the latest; merging merged rows must give the same.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], partition_by: Sequence[str] = (), table: str = "updates",
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.merge = merge
        self.spark = spark
        self.schema = f"{schema}, _seq long"
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.table = table
        self.log = _CommitLog(spark, root)

    def committed_batches(self) -> list[str]:
        return self.log.batches()

    def holds(self, batch: str) -> bool:
        """Whether a batch is committed."""
        return self.log.holds(batch)

    def committed_files(self) -> DataFrame:
        """The input files of all committed batches, where each was appended with its files: file_path."""
        return self.log.files()

    def append(self, batch: str, updates: DataFrame, files: DataFrame | None = None) -> bool:
        """Store the rows of ``batch`` and commit them, with its input files if given; a committed batch is skipped."""
        if self.log.holds(batch):
            return False
        seq = self.log.next_seq()
        path = self.log.new_path(self.table, seq)
        updates.withColumn("_seq", F.lit(seq).cast("long")).write.partitionBy(*self.partition_by).parquet(path)
        self.log.commit(batch, seq, [(self.table, None, seq, path)], files)
        self._merge_older()
        return True

    def _merge_older(self) -> None:
        """Merge the newest folders while the last few are of like size: 8 batches, then 64, and so on."""
        while True:
            last = self.log.folders(self.table)[-MERGED:]
            # How often 8 like folders went into each.
            levels = {(f.seq - f.since + 1).bit_length() // (MERGED.bit_length() - 1) for f in last}
            if len(last) < MERGED or len(levels) > 1:
                return
            since, seq = last[0].since, last[-1].seq
            path = self.log.new_path(self.table, seq)
            rows = self._read(last)
            if self.keys:
                rows = self._latest(rows, seq)
            rows.write.partitionBy(*self.partition_by).parquet(path)
            self.log.commit(None, seq, [(self.table, None, since, path)])

    def _read(self, folders: Sequence[Row]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", f"{self.log.root}/{self.table}")
        return reader.parquet(*[f.path for f in folders]).drop("run")

    def _latest(self, rows: DataFrame, seq: int) -> DataFrame:
        if self.merge:
            return self.merge(rows.drop("_seq")).withColumn("_seq", F.lit(seq).cast("long"))
        values = [c for c in rows.columns if c not in self.keys]
        newest = F.max_by(F.struct(*values), "_seq").alias("_v")
        return rows.groupBy(*self.keys).agg(newest).select(*[F.col(f"_v.{c}").alias(c) if c in values else c for c in rows.columns])

    def all_rows(self) -> DataFrame:
        """Every stored row, with the number ``_seq`` of its batch; with keys, merged folders hold the latest only."""
        return self._read(self.log.folders(self.table))

    def latest(self) -> DataFrame:
        """The table: for each key, the values of its latest committed update, or all its updates merged."""
        folders = self.log.folders(self.table)
        rows = self._read(folders)
        # The keys of one folder differ.
        return (self._latest(rows, folders[-1].seq) if len(folders) > 1 else rows).drop("_seq")
