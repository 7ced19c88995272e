"""Jobs over the text tables of a data folder: functions of
``(spark, data_root)`` that apply one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import alignment, byte_pairs, decontamination, html_text, language, language_model, line_dedup, neighbours, quality, simhash, token_shards, toxicity, vector_codes
from storeline.session import scratch_path
from storeline.sources.tables import read_table


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the digest of what stays of every document once lines
    that many documents share are dropped."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a fold kept out of learning."""
    return language.predict_held_out(read_table(spark, root, "documents"))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's tokens and their decoding."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    return byte_pairs.token_digests(read_table(spark, root, "documents"), ranks)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, most=4)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with a fold kept out of learning."""
    return toxicity.score_held_out(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with a fold kept out of learning."""
    return quality.score_held_out(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).drop("html")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    found = decontamination.find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("overlap").alias("overlap"), F.max("item_words").alias("item_words"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under an n-gram model of the others."""
    return language_model.score_held_out(read_table(spark, root, "documents"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in the training files, and their
    checksum, as read back from the files."""
    tokenizer = token_shards.read_tokenizer(token_shards.default_tokenizer_path())
    shards = token_shards.write_shards(read_table(spark, root, "documents"), scratch_path(spark, "tokens"), tokenizer)
    return token_shards.read_documents(shards).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The short code of every vector, its error and that of its label."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    return vector_codes.code_errors(vectors, "label").select(
        "vec_id", "code", "error", F.col("group_error").alias("label_error"), "codebooks_sha256")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers end together in every document."""
    return alignment.align_corpus(read_table(spark, root, "documents"), alignment.read_tokenizers())
