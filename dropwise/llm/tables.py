"""Cut lineage with tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_folder


def settled(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """The same rows, written to and read from a new table in the shared work folder.

    Later plans neither compute them again nor lose them with an executor, and Spark knows their
    true size when it chooses a join.
    """
    path = fresh_folder(rows.sparkSession, label)
    rows.write.option("compression", compression).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
