"""Join near-duplicate texts under the Jaccard distance of their word shingles.

Two texts are linked if their sets of five-word shingles share at least four fifths of their
union: a distance of at most 0.2. The join gives each text its connected component.

The distance of most texts is 1, so a few far pivots can't divide them. Regions grow from shared
shingles instead, and pivots are chosen inside:

1. Texts with equal sets are one from the start.
2. Each set's 48 smallest shingle hashes are its sketch. Of a linked pair's union, four fifths are
   shared, so the two sketches share at least 16 hashes (fewer than that has a chance below
   1e-11), or four fifths of a smaller set. Texts whose sketches share less with all others end here.
   Most end sooner: of the 20 smallest hashes, linked texts share at least two (with the same chance).
3. The others are divided again by the shingles that are rarest among themselves, so passages that
   many texts share don't bring them together. Each such shingle is a region.
4. A region's pivot is its most central text. Texts within 0.2 of it are its cell and linked
   through it, so copies need no pairs among themselves.
5. Texts of regions that still hold several components are joined once more by their whole sets,
   rarest shingles first. Two of them are compared if enough of both sets comes after the first
   shingle they share, and if the triangle inequality allows a link: their distances from a
   common nearest pivot differ by at most 0.2.

Every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components
from .memory import release_memory
from .tables import settled
from .words import WHITE_SPACE, WordHasher, mix, shingle_sets, text_blocks

SKETCH, SHARED = 48, 16
FEW, FEW_SHARED = 20, 2
#: Texts whose sets are handed on at once. Whole sets are larger than their texts.
SLICE = 500


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)
    release_memory()


def all_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    hasher = WordHasher(WHITE_SPACE)
    for _, data, offsets in text_blocks(texts):
        yield from shingle_sets(hasher.words(data, offsets))


def list_column(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)))


def node_column(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit digest of each set. It stands for all texts with that set, whatever their ids are."""
    return pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n (size of the set), node and the set's sketch."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(all_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), node_column(sets), list_column([s[:SKETCH] for s in sets])], ["doc_id", "n", "node", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n long, node long, sketch array<long>")


def whole_sets(documents: DataFrame) -> DataFrame:
    """node and its set for each row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(all_sets(batch.column(0)))
            yield pa.RecordBatch.from_arrays([node_column(sets), list_column(sets)], ["node", "shingles"])

    return documents.select("text").mapInArrow(measure, "node long, shingles array<long>")


def with_nodes(documents: DataFrame) -> DataFrame:
    """doc_id, node and the whole row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), node_column(list(all_sets(batch.column(1)))), batch.column(2)], ["doc_id", "node", "row"])

    rows = documents.select("doc_id", "text", F.struct(*documents.columns).alias("row"))
    fields = {f.name: f for f in rows.schema}
    return rows.mapInArrow(measure, T.StructType([fields["doc_id"], T.StructField("node", T.LongType()), fields["row"]]))


def needed(n: Column) -> Column:
    """How many sketch hashes a set of n shingles shares with any set linked to it."""
    return F.least(F.lit(SHARED), F.ceil(n * 4 / 5))


def similar_size(x: Column, y: Column) -> Column:
    return (5 * x >= 4 * y) & (5 * y >= 4 * x)


def once(rows: DataFrame) -> DataFrame:
    """One row for each node. Only rows that `times` marks as repeated are shuffled for it."""
    return rows.where("times = 1").unionByName(rows.where("times > 1").dropDuplicates(["node"]))


def in_company(nodes: DataFrame) -> DataFrame:
    """The nodes that share enough of their few smallest hashes with others to have a link."""
    few = nodes.select("node", F.explode(F.slice("sketch", 1, FEW)).alias("shingle"))
    common = few.groupBy("shingle").count().where(F.col("count") > 1).select("shingle")
    return few.join(common, "shingle").groupBy("node").count().where(F.col("count") >= FEW_SHARED).select("node")


def regions(nodes: DataFrame) -> DataFrame:
    """shingle, node, doc_id, n and shared (of its sketch) for texts that may have a link."""
    postings = nodes.select("node", "doc_id", "n", F.explode("sketch").alias("shingle"))
    common = postings.groupBy("shingle").count().where(F.col("count") > 1).select("shingle")
    postings = settled(postings.join(common, "shingle"), "postings")
    able = postings.groupBy("node", "n").agg(F.count("*").alias("shared")).where(F.col("shared") >= needed(F.col("n"))).select("node")
    postings = settled(postings.join(able, "node"), "postings")
    holders = postings.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") > 1)
    own = Window.partitionBy("node")
    ranked = postings.join(holders, "shingle").withColumns(
        {"shared": F.count("*").over(own), "rank": F.row_number().over(own.orderBy("holders", "shingle"))})
    # hashes that no other text has come before these in the order
    reach = F.col("shared") - needed(F.col("n")) + 1
    return ranked.where(F.col("rank") <= reach).select("shingle", "node", "doc_id", "n", "shared")


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """x, y and their distance."""
    left, right = sets.toDF("x", "xs"), sets.toDF("y", "ys")
    both = pairs.join(left, "x").join(right, "y").withColumn("both", F.size(F.array_intersect("xs", "ys")))
    union = F.size("xs") + F.size("ys") - F.col("both")
    return both.select("x", "y", (100 * F.col("both") >= 80 * union).alias("linked"), (1 - F.col("both") / union).alias("distance"))


def node_links(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all components of texts with different sets.

    nodes: node, n, sketch, the doc_id of a text with that set and how many times that row is there.
    """
    found = settled(regions(nodes), "regions")
    centre = found.groupBy("shingle").agg(F.min(F.struct(-F.col("shared") / F.least("n", F.lit(SKETCH)), "doc_id", "node", F.col("n").alias("size"))).alias("c"))
    found = found.join(centre.select("shingle", F.col("c.node").alias("pivot"), F.col("c.size").alias("size")), "shingle")
    found = settled(found, "regions")
    members = settled(nodes.select("node", "doc_id", "times").join(found.select("node").distinct(), "node", "left_semi"), "members")
    sets = whole_sets(documents.join(members, "doc_id", "left_semi"))
    sets = once(settled(sets.join(members.select("node", "times"), "node"), "sets")).drop("times")

    spokes = found.where((F.col("node") != F.col("pivot")) & similar_size(F.col("n"), F.col("size")))
    spokes = settled(overlaps(spokes.select(F.col("node").alias("x"), F.col("pivot").alias("y")).distinct(), sets), "spokes")
    links = spokes.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b"))

    # what the cells leave: regions that still hold several components
    cells = components(links)
    found = found.join(cells, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = found.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = settled(found.join(several.select("shingle"), "shingle").select("node", "n", "component").distinct(), "left")
    home = spokes.groupBy(F.col("x").alias("node")).agg(F.min(F.struct("distance", "y")).alias("home"))
    shingles = sets.join(left.select("node").distinct(), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") > 1)
    own = Window.partitionBy("node")
    ranked = shingles.join(common, "shingle").withColumn("rank", F.row_number().over(own.orderBy("holders", "shingle")) - F.count("*").over(own))
    ranked = ranked.join(left, "node").withColumn("place", F.col("n") + F.col("rank")).drop("rank", "holders")
    ranked = settled(ranked.where(F.col("place") <= F.floor(F.col("n") / 5) + 1).join(home, "node", "left"), "ranked")
    x, y = ranked.alias("x"), ranked.alias("y")
    # the first shingle that two sets share leaves only what comes after it for the rest of the overlap
    overlap = 1 + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    apart = (F.col("x.home.y") == F.col("y.home.y")) & (F.abs(F.col("x.home.distance") - F.col("y.home.distance")) > 0.2 + 1e-9)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
                   & similar_size(F.col("x.n"), F.col("y.n")) & (9 * overlap >= 4 * (F.col("x.n") + F.col("y.n"))) & ~F.coalesce(apart, F.lit(False)))
    pairs = settled(pairs.select(F.col("x.node").alias("x"), F.col("y.node").alias("y")).distinct(), "pairs")
    compared = pairs.select(F.col("x").alias("node")).union(pairs.select("y")).distinct()
    more = overlaps(pairs, sets.join(compared, "node", "left_semi"))
    return links.union(more.where("linked").select("x", "y"))


def linked_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """doc_id, n and node of each row; and for each node of texts with words and an id: its smallest
    doc_id, and `first`, the smallest doc_id of its component with the node that has it."""
    rows = settled(sketches(documents), "sketches")
    full = rows.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    texts = full.groupBy("node", "doc_id").agg(F.count("*").alias("times"))
    classes = settled(texts.groupBy("node").agg(F.min(F.struct("doc_id", "times")).alias("text")).select("node", "text.*"), "classes")
    nodes = once(full.join(classes, ["node", "doc_id"]))
    nodes = settled(nodes.join(in_company(nodes), "node", "left_semi"), "nodes")
    found = components(node_links(documents, nodes))
    classes = settled(classes.drop("times").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "classes")
    first = classes.groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    return rows.drop("sketch"), classes.join(first, "component").select("node", "doc_id", "first")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for each row.

    A text of fewer than five words is one shingle. Null and empty texts and texts without words
    have no shingles and no links. Different texts that share a doc_id are linked each on its own;
    rows without a doc_id are returned with a null component.
    """
    rows, classes = linked_texts(documents)
    linked = F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return rows.join(classes.select("node", "first"), "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), linked).alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, of the text with the smallest doc_id of each component.

    Different texts that share a doc_id stay if they are in different components. Of rows without
    words one stays for each doc_id. Rows without a doc_id all stay.
    """
    rows, classes = linked_texts(documents)
    wordless = rows.where((F.col("n") == 0) & F.col("doc_id").isNotNull()).select("doc_id", "node").distinct()
    repeated = rows.groupBy("doc_id").agg(F.count("*").alias("n"))
    kept = classes.where("first.node = node").select("doc_id", "node").union(wordless)
    kept = settled(kept.join(repeated, "doc_id"), "kept")
    single = documents.join(kept.where("n = 1"), "doc_id", "left_semi")
    several = with_nodes(documents.join(kept.where("n > 1"), "doc_id", "left_semi")).join(kept, ["doc_id", "node"], "left_semi")
    several = several.dropDuplicates(["doc_id", "node"]).select("row.*")
    return single.unionByName(several).unionByName(documents.where(F.col("doc_id").isNull()))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
