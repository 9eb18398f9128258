"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.frames import MAX_BROADCAST_BYTES_SETTING
from pitlake.llm.tables import read_table

NO_BROADCAST_SETTINGS = {
    MAX_BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *"row text_hash words hashes lines count start end spans shard slot node group label score".split(),
    *"host offset owner fingerprint component n_words n_removed stays _id a.b".split(),
]

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "ÉCOLE Straße İstanbul 東京 🏁 no-break line \x00 nul"),
    (None, "a row that has no id"),
    (None, None),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9006, "another text under that id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def generate_words(count: int, seed: object, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def load_sample_texts(spark: SparkSession, sample_dir: str) -> dict[int, str]:
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``COLLIDING_COLUMNS`` to expose column name collisions."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra"))
    )
