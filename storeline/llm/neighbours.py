"""Approximate nearest neighbours by cosine, with NN-descent and graph search.

Every vector starts with neighbours from a small group around a common pivot.
Then, again and again, each vector's neighbours (and those that name it) are
brought together and compared, since neighbours of a neighbour are likely
neighbours. Queries walk the finished graph greedily from where they stand.
Comparisons use 16-bit codes of the vectors; all that a query finds is scored
with the originals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.rows import slices
from storeline.session import checkpoint_root

DEGREE = 20  # neighbours kept for each vector
GROUP = 1_500  # vectors that start together
CROWD = 60  # vectors brought together in one comparison, about
PIVOTS = 2_048
STARTS = 8
FOUND = "array<struct<near:float,id:long>>"


def encode(vectors: np.ndarray) -> np.ndarray:
    """Rows as 16-bit integers, each scaled to its largest part."""
    most = np.abs(vectors).max(axis=1, keepdims=True)
    return np.rint(vectors / np.where(most > 0, most, 1) * 32767).astype(np.int16)


def lengths_of(codes: np.ndarray) -> np.ndarray:
    return np.sqrt((codes * codes).sum(axis=1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of each row of ``a`` with each of ``b``, less 1: so 32 bits still
    tell near copies apart. The sums are whole numbers, so a pair has the same
    value wherever it is computed."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a @ b.T / (lengths_of(a)[:, None] * lengths_of(b)[None] + 1e-300) - 1).astype(np.float32)


def row_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of ``a`` with those of ``b`` beside them, less 1."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a * b).sum(axis=1) / (lengths_of(a) * lengths_of(b) + 1e-300) - 1).astype(np.float32)


def codes_of(column: pa.Array) -> np.ndarray:
    held = column.to_pylist()
    return np.frombuffer(b"".join(held), np.int16).reshape(len(held), -1)


def keep_best(lists: DataFrame, key: str, most: int) -> DataFrame:
    """For each ``key`` the nearest distinct entries of its rows' ``found``,
    nearest first, ties to the lesser id."""
    def run(batches):
        for batch in batches:
            every, sizes = batch.column("found"), batch.column("found").value_lengths().to_numpy()
            near, ids = (x.to_numpy() for x in every.flatten().flatten())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            order = np.lexsort((ids, -near, row))
            near, ids, row = near[order], ids[order], row[order]
            if len(row):  # a pair has one cosine, so equal entries stand side by side
                new = np.concatenate([[True], (row[1:] != row[:-1]) | (ids[1:] != ids[:-1])])
                near, ids, row = near[new], ids[new], row[new]
            first = np.searchsorted(row, np.arange(batch.num_rows))
            kept = np.arange(len(row)) - first[row] < most
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(near[kept]), pa.array(ids[kept])], names=["near", "id"]))], names=[key, "found"])

    return (lists.groupBy(key).agg(F.flatten(F.collect_list("found")).alias("found"))
            .mapInArrow(run, f"`{key}` long, found {FOUND}"))


def gather(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Around each node the ``members`` (``id``, ``code``) that it names or that
    name it; a node that very many name has several rows."""
    links = graph.select("node", F.explode("found.id").alias("id"))
    both = links.unionByName(links.select(F.col("id").alias("node"), F.col("node").alias("id"))).distinct()
    crowds = both.groupBy("node").count().where(F.col("count") > 2 * CROWD).select(
        "node", F.ceil(F.col("count") / CROWD).alias("parts"))
    return (both.join(crowds, "node", "left").join(nodes.select("id", "code"), "id")
            .groupBy("node", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).alias("part"))
            .agg(F.collect_list(F.struct("id", "code")).alias("members")))


def compare_together(groups: DataFrame, most: int) -> DataFrame:
    """For each member of each row's ``members`` (``id`` and ``code``) the
    nearest others among them: ``node`` and ``found``."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                lists = batch.column("members").slice(at, 500)
                flat = lists.flatten()
                if not len(flat):
                    continue
                ids, codes = flat.flatten()
                ids, codes = ids.to_numpy(), codes_of(codes)
                ends = np.cumsum(lists.value_lengths().to_numpy())
                nodes, sizes, near, others = [], [], [], []
                for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
                    k = min(most, end - start - 1)
                    if k < 1:
                        continue
                    close = cosines(codes[start:end], codes[start:end])
                    np.fill_diagonal(close, -3)
                    top = np.argpartition(-close, k - 1, axis=1)[:, :k]
                    nodes.append(ids[start:end])
                    sizes.append(np.full(end - start, k))
                    near.append(np.take_along_axis(close, top, 1).ravel())
                    others.append(ids[start:end][top].ravel())
                if nodes:
                    pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(near)), pa.array(np.concatenate(others))],
                                                       names=["near", "id"])
                    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(nodes)), pa.ListArray.from_arrays(pa.array(offsets), pairs)],
                        names=["node", "found"])

    return groups.select("members").mapInArrow(run, f"node long, found {FOUND}")


def settle(pivots):
    """A function that adds to the vectors of Arrow batches the number of the
    nearest of each start's ``pivots``."""
    def run(batches):
        for batch in batches:
            codes = codes_of(batch.column("code"))
            own = np.zeros((len(codes), STARTS), np.int64)  # few vectors, and none of them picked: one group
            for start, chosen in enumerate(pivots.value):
                if chosen and len(codes):
                    own[:, start] = cosines(codes, np.stack([np.frombuffer(c, np.int16) for c in chosen])).argmax(axis=1)
            own += np.arange(STARTS) * PIVOTS
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * STARTS
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(own.ravel()))],
                                             names=["id", "code", "pivots"])

    return run


def neighbour_graph(nodes: DataFrame, total: int, rounds: int = 3) -> DataFrame:
    """``node`` and its nearest ``found`` among all ``nodes`` (``id``, ``code``)."""
    spark = nodes.sparkSession
    count = min(PIVOTS, max(1, total // GROUP))
    member = F.struct("id", "code")
    marks = F.array(*[F.pmod(F.xxhash64(F.lit(start), "id"), F.lit(1 << 40)) / (1 << 40) for start in range(STARTS)])
    few = 3.0 * count / max(total, 1)
    picked = sorted(nodes.where(F.array_min(marks) < few).select("code", F.posexplode(marks).alias("start", "mark"))
                    .where(F.col("mark") < few).select("start", "mark", "code").collect())
    # Groups of several starts overlap, so that every vector can be reached.
    pivots = spark.sparkContext.broadcast([[bytes(r.code) for r in picked if r.start == start][:count]
                                           for start in range(STARTS)])
    placed = (nodes.select("id", "code").mapInArrow(settle(pivots), "id long, code binary, pivots array<long>").checkpoint()
              .select("id", "code", F.explode("pivots").alias("pivot")))
    # A crowd around one pivot is dealt into parts, anew in each start, so that
    # links of one start join the parts of another.
    crowds = placed.groupBy("pivot").count().where(F.col("count") > 2 * GROUP).select(
        "pivot", F.ceil(F.col("count") / GROUP).alias("parts"))
    groups = (placed.join(F.broadcast(crowds), "pivot", "left")
              .groupBy("pivot", F.pmod(F.xxhash64("id", "pivot"), F.coalesce("parts", F.lit(1))).alias("part"))
              .agg(F.collect_list(member).alias("members")))
    graph = keep_best(compare_together(groups, DEGREE), "node", DEGREE).checkpoint()
    for _ in range(rounds):
        better = compare_together(gather(graph, nodes), 10).unionByName(graph)
        graph = keep_best(better, "node", DEGREE).checkpoint()
    return graph


def walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int) -> DataFrame:
    """The ``beam`` nearest nodes that a greedy search from each of the
    ``queries`` (``id``, ``code``) reaches: ``query`` and ``found``.

    Each hop opens all nodes among the nearest ``beam`` that are not yet open
    and adds their neighbours, until none is left to open.
    """
    around = gather(graph, nodes).select("node", "members").checkpoint()
    state = (queries.select(F.col("id").alias("query"), F.col("code").alias("own"))
             .join(graph, F.col("query") == F.col("node"), "left")
             .select("query", "own", F.coalesce("found", F.array().cast(FOUND)).alias("found"),
                     F.array("query").alias("open")).checkpoint())

    def measure(batches):
        for batch in slices(batches):
            lists = batch.column("members")
            (ids, codes), sizes = lists.flatten().flatten(), lists.value_lengths().to_numpy()
            own = np.repeat(codes_of(batch.column("own")), sizes, axis=0)
            near = row_cosines(own, codes_of(codes)) if len(ids) else np.zeros(0, np.float32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("query"), pa.ListArray.from_arrays(
                pa.array(offsets), pa.StructArray.from_arrays([pa.array(near), ids], names=["near", "id"]))],
                names=["query", "found"])

    while True:
        next_ = F.array_except("found.id", "open")
        ahead = state.select("query", "own", F.explode(next_).alias("node"))
        if ahead.isEmpty():
            return state.select("query", "found")
        seen = ahead.join(around, "node").select("query", "own", "members").mapInArrow(measure, f"query long, found {FOUND}")
        merged = keep_best(seen.unionByName(state.select("query", "found")), "query", beam + 1).select(
            "query", F.filter("found", lambda x: x["id"] != F.col("query")).alias("found"))
        state = (state.select("query", "own", F.array_union("open", next_).alias("open")).join(merged, "query")
                 .select("query", "own", "found", "open").checkpoint())


def smallest_rows(df: DataFrame, by: list[str], order: str, most: int) -> DataFrame:
    """The ``most`` rows of least ``order`` for each key, first within parts of
    a key so that a common one is not sorted in one place."""
    part = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(64)))
    for keys in ([*by, "_part"], by):
        part = part.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(order))).where(
            F.col("_rank") <= most)
    return part.drop("_part", "_rank")


def nearest_neighbours(df: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
                       most: int = 5, beam: int = 150) -> DataFrame:
    """The ``most`` nearest other rows of each query row: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision.

    Ties go to the lesser id. Equal vectors are one node of the graph with the
    least ids that could be asked for. Vectors that are null, all zero, or hold
    null or non-finite parts take no part; nor do rows without an id. A
    repeated row counts once. All vectors must have the same length.
    """
    checkpoint_root(df.sparkSession)
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                      is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .withColumn("key", F.struct(F.xxhash64("vector").alias("a"), F.hash("vector").alias("b"))))
    least = smallest_rows(rows.dropDuplicates(["vec_id"]), ["key"], "vec_id", most + 1)
    nodes = (least.groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector"))
             .withColumn("id", F.col("ids")[0]))

    def add_codes(batches):
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in encode(flat)], pa.binary())],
                                             names=["id", "key", "ids", "vector", "code"])

    nodes = nodes.select("id", "key", "ids", "vector").mapInArrow(
        add_codes, "id long, key struct<a:long,b:int>, ids array<long>, vector array<double>, code binary").checkpoint()
    asked = rows.where("is_query").dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "key").join(
        nodes.select("key", "id"), "key").select("query_id", "id").checkpoint()
    graph = neighbour_graph(nodes, nodes.count())
    reached = walk(graph, nodes, nodes.join(asked.select("id").distinct(), "id"), beam)

    # Codes decide who is looked at, the original vectors who is nearest.
    close = reached.select("query", F.explode(F.concat(F.array("query"), "found.id")).alias("id"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    own = nodes.select(F.col("id").alias("query"), F.col("vector").alias("own"))
    scored = (close.join(nodes.select("id", "ids", "vector"), "id").join(own, "query").withColumn(
        "score", dot("own", "vector") / F.sqrt(dot("own", "own") * dot("vector", "vector"))))
    by_node = (scored.select("query", "score", F.explode("ids").alias("vec_id")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = by_node.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    # A query's own row is left out here: equal queries share the list.
    return (asked.join(top, asked.id == top["query"])
            .select("query_id", F.posexplode(F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, most)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))
