"""Cleaning of a text corpus, from raw documents to tokens.

``STAGES`` lists the steps in order. Each takes the session, the documents and
the data folder and returns the documents that it keeps, with the columns of
the ``documents`` table; the last returns their tokens. :func:`run` writes what
a stage returns as Parquet in the shared checkpoint folder and reads it again
for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import byte_pairs, decontamination, language, line_dedup, simhash
from storeline.session import scratch_path
from storeline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go. Where no
    document names its language, none can be learnt, and all with letters stay."""
    parser = language.fit_languages(docs, F.col("doc_id").isNotNull())
    if not parser.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language.identify_language(docs, parser)
    return named.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, that of the least id.
    Documents without an id cannot be named and stay."""
    groups = simhash.near_duplicates(docs, shingle=4, most=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokens of every document, and whether they decode to its text."""
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(byte_pairs.default_ranks_path()))
    tokens = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, pairs), pairs)
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "token_ids", "n_tokens", whole.alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
