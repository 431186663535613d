"""Resolving notice paths to stored objects.

A path holding ``*``, ``?`` or ``[`` is a pattern over object paths (``*`` any run and
``?`` one character, neither crossing ``/``; ``[...]`` a class); it names every object it
matches, and nothing at all when none matches. Any other path is literal: it names the
object with exactly that path, or is reported ``missing``. A path ending in ``/`` names
a folder placeholder (status ``directory``); other objects have status ``file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.functions.text import folder_prefixes, glob_parts, has_glob, path_depth
from dropwise.operators.joins import bounded_broadcast

FILE, DIRECTORY, MISSING = "file", "directory", "missing"


def resolution_table(paths: DataFrame, catalog: DataFrame, path: str = "path") -> DataFrame:
    """One row per distinct path and object it names (object columns NULL when a literal
    path names nothing; no row for a pattern matching nothing).

    Paths are made distinct first (a map-side aggregate), so a path delivered very often
    costs one lookup. Patterns are joined to objects on (literal folder prefix, depth),
    then filtered by their regular expression: no pattern is compared with every object.
    """
    obj = catalog.select("object_path", "is_dir", "drop_line_no", "line_rows")
    distinct = paths.select(F.col(path).alias("_p")).distinct()

    literal = distinct.filter(~has_glob(F.col("_p")))
    lit_res = literal.join(obj, literal["_p"] == obj["object_path"], "left")

    patterns = (distinct.filter(has_glob(F.col("_p")))
                .withColumn("_g", glob_parts(F.col("_p")))
                .select("_p", F.col("_g.regex").alias("_regex"), F.col("_g.literal_dir").alias("_dir"),
                        path_depth(F.col("_p")).alias("_depth")))
    small = bounded_broadcast(patterns)
    pat_side = small if small is not None else patterns
    exploded = obj.select("*", F.explode(folder_prefixes(F.col("object_path"))).alias("_dir"),
                          path_depth(F.col("object_path")).alias("_depth"))
    pat_res = (exploded.join(pat_side, ["_dir", "_depth"], "inner")
               .filter(F.regexp_like(F.col("object_path"), F.col("_regex")))
               .select("_p", "object_path", "is_dir", "drop_line_no", "line_rows"))
    return lit_res.select("_p", "object_path", "is_dir", "drop_line_no", "line_rows").unionByName(pat_res)


def match_objects(paths: DataFrame, catalog: DataFrame, path: str = "path") -> DataFrame:
    """Expand each row of ``paths`` into the objects its path names.

    Adds ``object_path``, ``status`` (file, directory or missing), and the object's
    ``drop_line_no`` and ``line_rows``. Repeated deliveries repeat rows.
    """
    res = resolution_table(paths, catalog, path)
    small = bounded_broadcast(res)
    res_side = small if small is not None else res
    out = paths.join(res_side, F.col(path) == res_side["_p"], "inner").drop("_p")
    status = (F.when(F.col("object_path").isNull(), F.lit(MISSING))
              .when(F.col("is_dir"), F.lit(DIRECTORY)).otherwise(F.lit(FILE)))
    return out.withColumn("status", status).drop("is_dir")
