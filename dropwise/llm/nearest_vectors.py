"""Find the nearest vectors of many queries by looking at only part of each distance.

Vectors are divided into lists around centroids, and a query looks into the lists whose centroids
are nearest. A random rotation spreads each vector's length evenly over its components, so the first
components of two rotated vectors already tell about how far apart they are. A list is therefore read
as rotated vectors in blocks of columns: after each block, a hypothesis test drops the vectors whose
distance so far makes it very unlikely that they are among the nearest. What remains is measured on
the original vectors.

Centroids, rotation and the number of lists to look into are fitted on a bounded sample; every vector
is indexed. Lists are divided into parts of about `PART` vectors and their queries into groups of about
`GROUP`, so a list of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that the index is fitted on, about, and the least of them for each list.
SAMPLE, LEAST = 8_192, 32
PART, GROUP = 4_096, 256
#: Share of the sample's true neighbours that lie in the lists a query looks into.
TARGET = 0.97
#: Standard deviations by which a partial distance must miss before a vector is dropped.
DOUBT = 2.1


class Fit(NamedTuple):
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x to all rows of y."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def fit(sample: np.ndarray, lists: int, k: int, target: float) -> Fit:
    """Centroids by k-means, and as many probes as find `target` of the sample's own neighbours."""
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
    centroids = sample[random.permutation(len(sample))[:lists]]
    for _ in range(12):
        home = squares(sample, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        size = np.bincount(home, minlength=len(centroids))[:, None]
        centroids = np.where(size > 0, sums / np.maximum(size, 1), centroids)
    home = squares(sample, centroids).argmin(1)
    asked = sample[random.permutation(len(sample))[:512]]
    near = squares(asked, sample).argsort(1)[:, 1:k + 1]
    place = squares(asked, centroids).argsort(1).argsort(1)
    needed = np.sort(np.take_along_axis(place, home[near], 1).ravel())
    return Fit(rotation, centroids, 1 + int(needed[int(target * (len(needed) - 1))]) if len(needed) else 1)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def scan(columns: np.ndarray, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, turned: np.ndarray, partial: np.ndarray,
         edges: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k vectors nearest to a query.

    columns: rotated vectors, one row for each component; turned: the rotated query; partial: squared
    distances over the first block of components; edges: where the blocks end.
    """
    def measured(rows: np.ndarray) -> np.ndarray:
        return ((vectors[rows] - query) ** 2).sum(1)

    alive, size = np.arange(len(ids)), len(query)
    if len(ids) > k:
        bound = measured(np.argpartition(partial, k - 1)[:k]).max()
        for start, end in zip(edges, [*edges[1:], None]):
            likely = bound * (start / size * (1 + DOUBT / start ** 0.5) ** 2 if start < size else 1 + 1e-5) + 1e-9
            kept = partial <= likely
            alive, partial = alive[kept], partial[kept]
            if end is not None:
                partial = partial + ((columns[start:end, alive] - turned[start:end, None]) ** 2).sum(0)
    found = measured(alive)
    best = np.lexsort((ids[alive], found))[:k]
    return ids[alive[best]], np.sqrt(found[best])


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that take part: with an id, finite numbers and a length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def listed(vectors: DataFrame, model: Fit) -> DataFrame:
    """vec_id, embedding and list: the nearest centroid of each vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = squares(matrix(batch.column(1)), model.centroids).argmin(1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], ["vec_id", "embedding", "list"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id long, embedding {kind}, list int")


def probed(queries: DataFrame, model: Fit) -> DataFrame:
    """vec_id, embedding and list: each query with every list that it looks into."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = squares(matrix(batch.column(1)), model.centroids).argsort(1)[:, :model.probes]
                rows = pa.array(np.repeat(np.arange(len(order)), order.shape[1]))
                yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns), pa.array(order.ravel(), pa.int32())], ["vec_id", "embedding", "list"])

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(probe, f"vec_id long, embedding {kind}, list int")


def pieces(rows: DataFrame, lists: int, size: int) -> Column:
    """How many pieces of about `size` rows each list is divided into, as a column."""
    counts = [1] * lists
    for row in rows.groupBy("list").count().collect():  # one row for each centroid
        counts[row.list] = -(-row["count"] // size)
    return F.get(F.lit(counts), F.col("list"))


def packed(rows: DataFrame, pieces: Column, name: str, content: str) -> DataFrame:
    """The rows of each piece of a list as one array. Equal rows are one."""
    piece = F.pmod(F.xxhash64("vec_id"), pieces).cast("int").alias(name)
    return rows.groupBy("list", piece).agg(F.collect_set(F.struct("vec_id", "embedding")).alias(content))


def compared(work: DataFrame, model: Fit, k: int) -> DataFrame:
    """query_id, vec_id and score: the k nearest vectors of each part for each query that looks into it."""
    size = len(model.rotation)
    edges = sorted({max(1, size * i // 8) for i in (2, 3, 4, 6, 8)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, part in zip(*batch.columns):
                ids, vectors, queries = part.values.field(0).to_numpy(), matrix(part.values.field(1)), matrix(asked.values.field(1))
                columns, turned = np.ascontiguousarray((vectors @ model.rotation).T), queries @ model.rotation
                partial = squares(turned[:, :edges[0]], columns[:edges[0]].T)
                found = [scan(columns, vectors, ids, *row, edges, k) for row in zip(queries, turned, partial)]
                names = np.repeat(asked.values.field(0).to_numpy(), [len(f) for f, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(names), *(pa.array(np.concatenate(c)) for c in zip(*found))], ["query_id", "vec_id", "score"])

    return work.select("asked", "vectors").mapInArrow(compare, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = SAMPLE, target: float = TARGET) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance): about the k nearest vectors of each query.

    vectors and queries: vec_id, embedding. A query's own id is never among its results. Equal
    distances rank by ascending vec_id. Rows without an id, and vectors that are null, all zero or
    hold null or non-finite components take no part; nor do those of another length than most.
    Repeated rows are one row. An id with several vectors is as near as its nearest one; as a query it
    stands for the smallest of them.

    sample: about how many vectors the index is fitted on. The number of lists grows with the square
    root of the number of vectors, up to one for every 32 vectors of the sample.
    """
    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    vectors = vectors.where(F.size("embedding") == sizes["size"])
    queries = queries.where(F.size("embedding") == sizes["size"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / sizes["count"]))
    fitted_on = matrix(vectors.where(chance).select("embedding").toArrow().column(0).combine_chunks())
    lists = max(1, min(int(sizes["count"] ** 0.5 / 2), len(fitted_on) // LEAST))
    model = fit(fitted_on, lists, k, target) if len(fitted_on) else Fit(np.eye(sizes["size"]), np.zeros((1, sizes["size"])), 1)

    homes, probes = listed(vectors, model), probed(queries, model)
    parts = pieces(homes, lists, PART)
    groups = packed(probes, pieces(probes, lists, GROUP), "group", "asked").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    # The sizes of packed arrays are underestimated, so without the hint all vectors could be broadcast through the driver.
    found = compared(groups.hint("merge").join(packed(homes, parts, "part", "vectors"), ["list", "part"]), model, k + 1)
    found = found.where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
