"""Search of training documents for passages of benchmark items.

Spaced seeds find candidates: windows of words are hashed under fixed masks
that leave some positions out, so a changed word there does not hide a match.
Around every hit the two texts are compared word by word, and a stretch with
enough more equal words than changed ones counts as an overlap. All of it is
made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ("110101101", "101110011")  # 1: the word counts, 0: any word will do
SPAN = len(MASKS[0])
MOST_BROADCAST = 1_000_000  # seeds of 20 bytes; more of them are joined by a shuffle


def words_of(text: str | Column) -> Column:
    """Runs of letters and digits in lower case. What a text begins or ends
    with besides them leaves an empty word there."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def seeds(df: DataFrame) -> DataFrame:
    """``df`` (with ``words``) exploded to ``seed`` and ``place`` for both
    masks at every window. A text shorter than a window has one seed of what is
    there."""
    kept = [c for c in df.columns if c != "words"]
    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - SPAN, F.lit(0)))
    windows = (df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
               .select(*kept, F.posexplode(F.transform(starts, lambda i: F.slice("hashes", i + 1, SPAN)))
                       .alias("place", "window")))
    under = [F.xxhash64(F.lit(n), *[F.get("window", F.lit(i)) for i, c in enumerate(mask) if c == "1"])
             for n, mask in enumerate(MASKS)]
    return windows.select(*kept, "place", F.explode(F.array(*under)).alias("seed"))


def longest_overlap(words: str, item: str, offset: str) -> Column:
    """The best stretch of the item laid over the text at ``offset``: its equal
    words less its changed ones, at the most."""
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(state: Column, i: Column) -> Column:
        at = F.col(offset) + i
        equal = (at >= 0) & F.coalesce(F.get(words, F.greatest(at, F.lit(0))) == F.get(item, i), F.lit(False))
        now = F.greatest(state["now"] + F.when(equal, 1).otherwise(-1), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"))

    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), start, step, lambda s: s["best"])


def find_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", least: int = 12,
                  share: float = 0.6) -> DataFrame:
    """One row per document and benchmark item that share a passage: ``doc_id``,
    ``text_hash``, ``item_id``, ``overlap`` (equal words less changed ones) and
    ``item_words``.

    An overlap has at least ``least`` words, or ``share`` of the item if that
    is less. Null and empty texts match nothing, nor do items of fewer than
    nine words, which say too little. Repeated rows give one row.
    """
    items = (benchmark.select(F.col(item_id).alias("item_id"), words_of(item_text).alias("words"))
             .where(F.size("words") >= SPAN).distinct())
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    marks = seeds(items).withColumnRenamed("place", "item_place")
    small = marks.count() <= MOST_BROADCAST
    sized = F.broadcast if small else (lambda side: side)
    hits = (seeds(own.withColumn("words", words_of("text")).drop("text")).join(sized(marks), "seed")
            .select("doc_id", "text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("offset"))
            .distinct())
    hits = hits.alias("h").join(own.alias("d"), F.col("h.doc_id").eqNullSafe(F.col("d.doc_id"))
                                & (F.col("h.text_hash") == F.col("d.text_hash"))).select("h.*", "d.text")
    compared = (hits.withColumn("words", words_of("text")).drop("text")
                .join(sized(items.withColumnRenamed("words", "item")), "item_id")
                .withColumn("overlap", longest_overlap("words", "item", "offset"))
                .withColumn("item_words", F.size(F.array_remove("item", ""))))
    return (compared.where(F.col("overlap") >= F.least(F.lit(least), F.ceil(share * F.col("item_words"))))
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(F.max("overlap").alias("overlap"), F.max("item_words").alias("item_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` without the documents that share a passage with a benchmark item."""
    found = find_overlaps(docs, benchmark, doc_id, text).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")
