"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in at most ``most`` of 64 bits agree closely in at
least one of four blocks of bits. Each block has a vantage-point tree: a node
parts fingerprints by their Hamming distance to a chosen one, and a search
follows a branch only where the triangle inequality allows a match. The
leaves are the shards that Spark distributes; a fingerprint lives in one shard
of each tree and visits the others that its search reaches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.components import connected_components
from storeline.llm.rows import add_columns, join_spread, ranges, raw_texts
from storeline.session import checkpoint_root

BLOCKS = ((0, 22), (22, 36), (36, 50), (50, 64))  # bits of each tree
SAMPLE = 1 << 17  # fingerprints that shape the trees
SHARD = 2_000  # fingerprints that a shard is meant to hold
CELL = 20_000  # fingerprints of a shard that one group compares with as many
PAIRS = 1 << 22  # distances computed at once


def fingerprints(strings: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each UTF-8 text: bit i is set if more than half of its word
    shingles have it set in their XXH64 (seed 42). Words are what ASCII white
    space parts, with A-Z in lower case; a shorter text is one shingle, and no
    word gives zero."""
    out = np.zeros(len(strings), np.uint64)
    for i, text in enumerate(strings):
        words = text.lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        n = max(1, len(words) - shingle + 1)
        ends = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[:n].tolist(), ends.tolist())], ">u8")
        set_ = sum(np.unpackbits(hashes[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1)
                   .sum(axis=0, dtype=np.int64) for k in range(0, n, 65536))
        out[i] = np.packbits(2 * set_ > n).view(">u8")[0]
    return out


def add_fingerprints(df: DataFrame, text: str, shingle: int, name: str = "fingerprint") -> DataFrame:
    """``df`` with each text's fingerprint as a signed 64-bit integer."""
    return add_columns(df, f"`{name}` long", lambda batch: [
        fingerprints(raw_texts(batch.column(text)), shingle).view(np.int64)])


@dataclass
class VantageTree:
    """A tree over some bits of the fingerprints. ``near[i]`` and ``far[i]``
    follow node i; below zero they are shards, -1 - number."""

    mask: np.uint64
    radius: int  # a match differs in no more bits of the mask
    vantage: list[int] = field(default_factory=list)
    limit: list[int] = field(default_factory=list)
    near: list[int] = field(default_factory=list)
    far: list[int] = field(default_factory=list)
    shards: int = 0

    def grow(self, sample: np.ndarray, least: int) -> int:
        """Part the sample at the median distance until a shard would have
        fewer than ``least`` of it, or all of it is equally far."""
        if len(sample) >= 2 * least:
            # Of a few candidates the one that parts the sample most evenly.
            best = None
            for v in sample[:: max(1, len(sample) // 8)][:8]:
                away = np.bitwise_count((sample ^ v) & self.mask)
                for cut in np.unique([max(0, int(np.median(away)) - 1), int(np.median(away))]):
                    inside = int((away <= cut).sum())
                    even = min(inside, len(sample) - inside)
                    if best is None or even > best[0]:
                        best = (even, v, int(cut), away <= cut)
            if best[0] >= max(1, least // 4):
                node = len(self.vantage)
                for held, value in ((self.vantage, int(best[1])), (self.limit, best[2]),
                                    (self.near, 0), (self.far, 0)):
                    held.append(value)
                self.near[node] = self.grow(sample[best[3]], least)
                self.far[node] = self.grow(sample[~best[3]], least)
                return node
        self.shards += 1
        return -self.shards

    def route(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and shard of every shard that a search with this radius reaches;
        with radius 0 each row's own shard."""
        found, open_ = [], [(0 if self.vantage else -1, np.arange(len(prints)))]
        while open_:
            node, rows = open_.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), -1 - node)))
                continue
            away = np.bitwise_count((prints[rows] ^ np.uint64(self.vantage[node])) & self.mask).astype(int)
            limit = self.limit[node]
            open_ += [(child, part) for child, part in
                      ((self.near[node], rows[away - radius <= limit]),
                       (self.far[node], rows[away + radius > limit])) if len(part)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def plant(sample: np.ndarray, total: int, most: int) -> list[VantageTree]:
    """One tree a block. Radii are dealt so that fingerprints within ``most``
    bits are within the radius of at least one block."""
    spare = most + 1 - len(BLOCKS)
    least = max(8, len(sample) * SHARD // max(total, 1))
    trees = []
    for i, (low, high) in enumerate(BLOCKS):
        radius = max(0, -(-(spare - i) // len(BLOCKS))) if spare > 0 else 0
        tree = VantageTree(np.uint64(((1 << (high - low)) - 1) << low), radius)
        tree.grow(sample, least)
        trees.append(tree)
    return trees


def union_pairs(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair in an array of parents, by lesser index."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def links_within(prints: np.ndarray, home: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every resident fingerprint of a shard (``home``) to all
    others at most ``most`` bits away: one to the least of each joined set,
    not one for each pair."""
    parent = np.arange(len(prints))
    residents = np.flatnonzero(home)
    step = max(1, PAIRS // max(1, len(prints)))
    for start in range(0, len(residents), step):
        rows = residents[start:start + step]
        a, b = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[None]) <= most)
        union_pairs(parent, rows[a], b)
    moved = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[moved], prints[parent[moved]]


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` rows just
    as all pairs at most ``most`` bits apart would."""
    spark = prints.sparkSession
    total = prints.count()
    hashed = F.pmod(F.xxhash64(F.lit(7), "fingerprint"), F.lit(1 << 40)) / (1 << 40)
    picked = prints.where(hashed < 1.0 * SAMPLE / max(total, 1)).toPandas()["fingerprint"]
    trees = plant(np.unique(picked.to_numpy(np.int64).view(np.uint64)), total, most)
    shards = spark.sparkContext.broadcast(trees)  # as many nodes as SAMPLE / 8 at most

    def count(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy().view(np.uint64)
            for t, tree in enumerate(shards.value):
                shard, n = np.unique(tree.route(rows, tree.radius)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shard), t)), pa.array(shard),
                                                  pa.array(n)], names=["tree", "shard", "n"])

    sizes = (prints.mapInArrow(count, "tree long, shard long, n long").groupBy("tree", "shard")
             .agg(F.sum("n").alias("n")).where(F.col("n") > CELL).toPandas())
    parts = [np.ones(tree.shards, np.int64) for tree in trees]
    for t, shard, n in sizes.itertuples(index=False):
        parts[t][shard] = -(-n // CELL)
    # A crowded shard becomes a square of cells: its residents are dealt over
    # the rows and all that search it over the columns.
    cells = spark.sparkContext.broadcast(parts)

    def deal(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy().view(np.uint64)
            spot = (rows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            for t, tree in enumerate(shards.value):
                for home, radius in ((True, 0), (False, tree.radius)):
                    at, shard = tree.route(rows, radius)
                    if not home:
                        own = np.zeros(len(rows), np.int64)
                        lived = tree.route(rows, 0)
                        own[lived[0]] = lived[1]
                        again = (own[at] != shard) | (cells.value[t][shard] > 1)
                        at, shard = at[again], shard[again]
                    n = cells.value[t][shard]
                    mine = (spot[at] % n.astype(np.uint64)).astype(np.int64)
                    other = ranges(np.zeros(len(n), np.int64), n)
                    at, shard, mine, width = (np.repeat(x, n) for x in (at, shard, mine, n))
                    cell = mine * width + other if home else other * width + mine
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), t)), pa.array(shard), pa.array(cell),
                         pa.array(rows[at].view(np.int64)), pa.array(np.full(len(at), home))],
                        names=["tree", "shard", "cell", "fingerprint", "home"])

    def link(group: pa.Table) -> pa.Table:
        rows = group.column("fingerprint").to_numpy().view(np.uint64)
        a, b = links_within(rows, group.column("home").to_numpy(), most)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.mapInArrow(deal, "tree long, shard long, cell long, fingerprint long, home boolean")
    return (dealt.groupBy("tree", "shard", "cell").applyInArrow(link, "a long, b long")
            .where("a != b").distinct())


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, most: int = 4) -> DataFrame:
    """One row per row of ``df``: ``doc_id``, its ``fingerprint`` as 16 hex
    digits and ``component_id``, the least id that links of at most ``most``
    differing bits reach.

    Texts without words have fingerprint zero and link like any other. Rows
    without an id link others but name no component; where no row has an id,
    ``component_id`` is null. Equal fingerprints are compared once.
    """
    checkpoint_root(df.sparkSession)
    docs = add_fingerprints(df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                            "text", shingle).drop("text").checkpoint()
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    members = connected_components(near_links(prints.select("fingerprint"), most))
    rooted = prints.join(members, prints.fingerprint == members.node, "left").select(
        "fingerprint", "least", "root").checkpoint()
    linked = rooted.where("root is not null")
    names = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = (join_spread(linked, names, "root").select("fingerprint", "component_id").unionByName(
        rooted.where("root is null").select("fingerprint", F.col("least").alias("component_id"))))
    return docs.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
