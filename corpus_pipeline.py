"""Corpus preprocessing pipeline: quality filter, line dedup, near-dedup, decontamination and BPE encoding.

Each stage takes a session, the previous stage's output and the corpus table directory. All but the last preserve the
input columns. See the operators' docstrings for edge-case handling. Stages that run Python code reduce the session's
Arrow batch size to bound off-heap executor memory.

    spark-submit corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.boilerplate import drop_boilerplate
from pitlake.llm.bpe import Tokenizer
from pitlake.llm.decontamination import drop_contaminated
from pitlake.llm.frames import limit_arrow_batch_size
from pitlake.llm.near_duplicates import drop_near_duplicates
from pitlake.llm.quality import drop_low_quality, train_quality_model
from pitlake.llm.tables import read_table, read_training_labels
from pitlake.scratch import Scratch
from pitlake.session import start_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop the documents it rejects."""
    limit_arrow_batch_size(spark)
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, drop boilerplate-only documents and recompute ``n_chars``."""
    return drop_boilerplate(docs, F.col("source")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the tokens decode to its text)."""
    limit_arrow_batch_size(spark)
    return Tokenizer.from_file().encode_documents(docs)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    only reruns its own tasks. The stage's intermediate tables and input checkpoint are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = Scratch()
    for _, stage in STAGES:
        with Scratch():
            docs = checkpoints.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
