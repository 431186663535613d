"""Memory of Python worker processes, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What `make` returned when this process first asked for `key`.

    This code can reach executors by value, anew for each task, so its own globals don't outlive one.
    A module registered under a name of its own does."""
    home = vars(sys.modules.setdefault("dropwise_kept_in_worker", ModuleType("dropwise_kept_in_worker")))
    kept = home.setdefault("kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside hand rows to Python in batches of `rows`, which bounds the memory that long
    texts take on both sides."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def release_memory() -> None:
    """Give the memory that finished arrays left behind back to the system, where its C library can.

    Without this, a worker that once held much stays large through all later stages, beside the
    executor's own memory."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
