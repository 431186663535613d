"""Object stores seen as tables.

``TableObjectStore`` serves a store whose listing and content are tables: one row per
stored object (path, stored time, line end, whether the content ends with a line end)
and one row per line (path, line number, text). This is how a landing zone's objects
are kept for replay and audit, and it lets every read be a join that Spark distributes.

The lines an object yields when read are its line rows in line-number order, except
that an empty last line of an object without a final line end does not exist (the
content simply ends with a line end).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.session import settled

# Object catalogs by application and state of the store's files, so jobs over the same
# unchanged store share one per-object aggregate of the line table.
_CATALOGS: dict = {}

# Most object paths a batch may list to prune the line scan by path.
PRUNE_PATHS = 5_000


def cluster_lines(lines: DataFrame, dest: str, partitions: int) -> None:
    """Rewrite a line table clustered by (object_path, line_no): range partitions (a huge
    object spans several), sorted within each file, so Parquet min/max statistics on
    object_path let per-batch reads skip row groups."""
    (lines.repartitionByRange(partitions, "object_path", "line_no")
     .sortWithinPartitions("object_path", "line_no").write.parquet(dest))


class TableObjectStore:
    """A store backed by an objects table and a lines table."""

    def __init__(self, objects: DataFrame, lines: DataFrame):
        from dropwise.operators.joins import spread
        self.objects = objects.select("object_path", "stored_time", "line_end", "final_newline")
        self.lines = spread(lines.select("object_path", "line_no", "line"))
        self.tables_dir: str | None = None
        self._catalog: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "TableObjectStore":
        store = cls(spark.read.parquet(f"{tables_dir}/stored_objects.parquet"),
                    spark.read.parquet(f"{tables_dir}/object_lines.parquet"))
        store.tables_dir = tables_dir
        return store

    def latest(self) -> "TableObjectStore":
        """The store with all objects stored by now."""
        if self.tables_dir is None:
            return self
        return TableObjectStore.from_tables(self.objects.sparkSession, self.tables_dir)

    def line_stats(self) -> DataFrame:
        """Per object: line rows and the greatest line number. A partial (map-side)
        aggregate, so only one row per object per task is shuffled."""
        return self.lines.groupBy("object_path").agg(
            F.count(F.lit(1)).alias("line_rows"), F.max("line_no").alias("last_line_no"))

    def _state(self) -> tuple:
        """Changes whenever a file of the store's tables is added, removed or rewritten."""
        spark = self.objects.sparkSession
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
            [f"{self.tables_dir}/stored_objects.parquet", f"{self.tables_dir}/object_lines.parquet"])
        state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
        return (spark.sparkContext.applicationId, *state)

    def catalog(self) -> DataFrame:
        """One row per stored object: path, stored time, whether it is a folder
        placeholder, its line rows, and ``drop_line_no``, the line number of a last line
        that vanishes when read (set when the content has no final line end)."""
        if self._catalog is None:
            key = self._state() if self.tables_dir else None
            if key in _CATALOGS:
                self._catalog = _CATALOGS[key]
                return self._catalog
            stats = self.line_stats()
            cat = (self.objects.join(stats, "object_path", "left")
                   .select(
                       "object_path", "stored_time",
                       F.col("object_path").endswith("/").alias("is_dir"),
                       F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
                       F.when(F.col("final_newline") == F.lit(False), F.col("last_line_no")).alias("drop_line_no")))
            self._catalog = settled(cat, "object-catalog")
            if key:
                _CATALOGS[key] = self._catalog
        return self._catalog

    # The two calls every load plan makes on a store.
    carry = ("drop_line_no",)

    def resolve(self, paths: DataFrame, path: str = "path") -> DataFrame:
        """Rows of ``paths`` expanded to the objects they name, with ``status``."""
        from dropwise.operators.resolve import match_objects
        return match_objects(paths, self.catalog(), path)

    def read(self, files: DataFrame) -> DataFrame:
        """Every line of each row's object (status file), once per row: ``line_no``, ``line``.

        When the batch names at most ``PRUNE_PATHS`` objects, the line scan is also
        filtered by those paths; Parquet row-group statistics then skip the rest of a
        table clustered by path (see ``cluster_lines``)."""
        from dropwise.operators.lines import delivered_lines
        files = settled(files, "delivered-files")
        listed = files.select("object_path").distinct().limit(PRUNE_PATHS + 1).collect()
        lines = self.lines
        if len(listed) <= PRUNE_PATHS:
            lines = lines.filter(F.col("object_path").isin([r.object_path for r in listed]))
        return delivered_lines(files, lines, self.catalog()).drop(*self.carry)


class FileObjectStore:
    """A store that is a file system; notice paths (after the prefix) are file paths."""

    carry: tuple = ()

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def latest(self) -> "FileObjectStore":
        """The store itself: it looks files up anew for each batch."""
        return self

    def resolve(self, paths: DataFrame, path: str = "path") -> DataFrame:
        from dropwise.sources.files import match_files
        return match_files(paths, path).withColumnRenamed("file_path", "object_path").drop("size_bytes")

    def read(self, files: DataFrame) -> DataFrame:
        from dropwise.operators.joins import bounded_broadcast
        from dropwise.sources.files import read_file_lines
        files = settled(files, "delivered-files")
        lines = (read_file_lines(self.spark, files.select(F.col("object_path").alias("file_path")))
                 .select(F.col("file_path").alias("object_path"), F.col("position").alias("line_no"), "line"))
        small = bounded_broadcast(files, written=True)
        side = small if small is not None else files
        return lines.join(side, "object_path", "inner")
