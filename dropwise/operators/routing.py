"""Routing notice paths to sources by literal substring matchers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.sources.config import MAX_CONFIG_ROWS


def filter_paths(paths: DataFrame, matcher: str, path: str = "path") -> DataFrame:
    """Keep rows whose path contains ``matcher`` (exact code points, case-sensitive,
    bucket included; wildcard paths are tested as plain text)."""
    return paths.filter(F.col(path).contains(F.lit(matcher)))


def route(paths: DataFrame, routes: DataFrame, path: str = "path", bounded: bool = False) -> DataFrame:
    """Pair each path with every route whose ``pattern_matcher`` it contains: zero, one or
    many. Routes are independent (no first-match rule); an empty matcher takes every path.

    ``routes`` is configuration (one row per source), bounded by ``MAX_CONFIG_ROWS`` and
    checked before it is broadcast (``bounded`` when it was built from a configuration
    already checked at load); the path side is streamed without a shuffle.
    """
    if not bounded and routes.limit(MAX_CONFIG_ROWS + 1).count() > MAX_CONFIG_ROWS:
        raise ValueError("routes are configuration; too many to broadcast")
    r = F.broadcast(routes)
    return paths.join(r, F.col(path).contains(r["pattern_matcher"]), "inner").drop("pattern_matcher")
