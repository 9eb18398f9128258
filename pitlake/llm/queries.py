"""Report queries that run each corpus operator with its production settings on a directory of exported tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet. Reports use digests instead of
full texts and token lists, so that runs are cheap to compare.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.boilerplate import strip_boilerplate
from pitlake.llm.bpe import Tokenizer
from pitlake.llm.decontamination import find_contamination
from pitlake.llm.frames import text_or_empty
from pitlake.llm.licenses import scan_licenses
from pitlake.llm.near_duplicates import group_near_duplicates
from pitlake.llm.quality import score_quality, train_quality_model
from pitlake.llm.sharding import assign_shards, compute_shard_id
from pitlake.llm.substrings import WORD_PATTERN, remove_repeated_passages
from pitlake.llm.tables import is_held_out, read_table, read_training_labels
from pitlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_urls,
    train_url_model,
)

NUM_SHARDS = 24

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per license match with its coverage and span. Documents with no match get one row with nulls."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.inline_outer("matches")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids (little-endian int32) and decoded text."""
    tokenizer = Tokenizer.from_file()

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.values.to_numpy().astype("<i4", copy=False)
        id_digests = [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(token_ids.offsets.to_pylist())
        ]
        decoded_digests = [
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in tokenizer.decode_batch(token_ids)
        ]
        columns = [
            token_ids.value_lengths().cast(pa.int64()),
            id_digests,
            decoded_digests,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    docs_df = read_table(spark, sf_dir, "documents")
    return docs_df.select(
        "doc_id", compute_digests(tokenizer.encode("text")).alias("digests")
    ).select("doc_id", "digests.*")


def rendezvous_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot under equal weights, and its shard after one more shard is added."""
    text_bytes = text_or_empty().cast("binary")
    records_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records_df, [1] * NUM_SHARDS).withColumn(
        "grown_shard", compute_shard_id(F.col("doc_id"), [1] * (NUM_SHARDS + 1))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise which benchmark items matched."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% ``held_out`` split."""
    docs_df = read_table(spark, sf_dir, "documents")
    scores_df = score_quality(
        docs_df, train_quality_model(docs_df, read_training_labels(spark, sf_dir))
    )
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to boosted trees trained on rule and spam-word labels."""
    pages_df = read_table(spark, sf_dir, "pages")
    return classify_urls(
        pages_df, train_url_model(label_urls(pages_df, URL_RULES)), URL_RULES
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in passages of 50+ words found in an earlier document, and hash the remaining words."""
    remaining_text = F.array_join(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), " "
    )
    deduplicated_df = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=4
    )


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with the boilerplate lines of its source removed."""
    return strip_boilerplate(read_table(spark, sf_dir, "documents"), F.col("source"))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
