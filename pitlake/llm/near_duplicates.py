"""Near-duplicate detection with b-bit MinHash (Li and Koenig, 2010), a multi-index Hamming join and exact verification.

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures are within the index's radius
form candidate groups, in which links are verified against the full sets, so there are no false positives. With the
default index, the false negative rate is about 1 in 100,000 for pairs with a similarity of exactly 0.8, and below 1 in
a billion at 0.85. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitlake.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_key_exprs,
    prepare_join_side,
)
from pitlake.llm.hamming import MultiIndex
from pitlake.llm.linking import LinkPredicate, find_components_in_disjoint_groups
from pitlake.llm.words import hash_ngrams, hash_words, iter_text_chunks
from pitlake.operators.joins import lookup
from pitlake.scratch import materialize

_HASH_CHUNK_SIZE = 512
_SIGNATURE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_hash", pa.binary()),
        ("signature", pa.binary()),
    ]
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
    block_shingles: int = 200_000,
) -> DataFrame:
    """Group documents by linking those whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle counts as one shingle; null
    or blank text has no shingles and is never linked.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the document's connected component) and
    ``kept`` (whether that id is the document's own). Rows with a null id are linked normally but are never ``kept``.

    A threshold well below 0.8 requires an index with shorter chunks. ``block_shingles`` only affects task size.
    """
    components_df = _assign_components(
        docs, shingle_words, threshold, index, block_shingles
    )
    return components_df.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "(doc_id = component_id) IS TRUE AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
    block_shingles: int = 200_000,
) -> DataFrame:
    """Keep exactly one row per group found by ``group_near_duplicates``, plus all rows that contain no words.

    The row with the smallest id is kept, with null ids ranked last. Ties are broken by the text hash and then by a
    hash of the whole row.
    """
    components_df = _assign_components(
        docs, shingle_words, threshold, index, block_shingles
    ).where("n_shingles > 0")
    key_counts = materialize(
        components_df.groupBy(*DOC_KEY_COLUMNS, "component").count()
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *DOC_KEY_COLUMNS)
    ranked_keys = lookup(
        key_counts,
        key_counts.groupBy("component").agg(F.min(sort_key).alias("first")),
        ["component"],
    )
    duplicate_keys = ranked_keys.withColumn("stays", sort_key == F.col("first")).where(
        "NOT stays OR count > 1"
    )
    flagged_df = join_on_doc_key(
        docs.select(F.struct("*").alias("row"), *doc_key_exprs()),
        duplicate_keys.select(*DOC_KEY_COLUMNS, "stays"),
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated_df = (
        flagged_df.where("stays").groupBy(DOC_KEY_COLUMNS).agg(min_hash_row)
    )
    return (
        flagged_df.where("stays IS NULL")
        .select("row")
        .union(deduplicated_df.select("row"))
        .select("row.*")
    )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in iter_text_chunks(texts):
        hashes, bounds = hash_words(pc.ascii_lower(texts[chunk]))
        shingles = hash_ngrams(hashes, shingle_words)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - start >= shingle_words:
                doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
                yield doc_shingles[
                    np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                ]
            else:
                yield np.array(
                    (
                        [xxhash.xxh3_64_intdigest(hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )


def compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a MinHash signature: for each odd 32-bit multiplier, an 8-bit hash of its minimum shingle product."""
    values = shingles.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _HASH_CHUNK_SIZE):
        np.minimum(
            min_hashes,
            (values[start : start + _HASH_CHUNK_SIZE, None] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return (min_hashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8).tobytes()


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, symbols: int
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        np.random.RandomState(0).randint(1 << 32, size=symbols, dtype=np.uint32) | 1
    )
    for batch in filter(len, batches):
        sketches = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                compute_minhash(shingles, multipliers),
            )
            for shingles in iter_shingle_sets(batch["text"], shingle_words)
        ]
        yield pa.record_batch(
            [*batch.select(DOC_KEY_COLUMNS).columns, *zip(*sketches)], _SIGNATURE_SCHEMA
        )


def _make_jaccard_predicate(
    texts: Sequence[str], shingle_words: int, least: Fraction
) -> LinkPredicate:
    """Build a predicate that checks for a Jaccard similarity of at least ``least``.

    Intersections are counted using bitsets over the shingles that occur in at least two of the texts.
    """
    shingle_sets = list(
        iter_shingle_sets(pa.array(texts, pa.large_string()), shingle_words)
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    bit_positions = np.cumsum(counts > 1)
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    bit_indices = bit_positions[shingle_ids[is_shared]]
    bitsets = np.zeros((len(shingle_sets), bit_positions[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (doc_indices, bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    def is_similar(member: int, candidates: np.ndarray) -> np.ndarray:
        nonzero_columns = np.flatnonzero(bitsets[member])
        intersection_sizes = np.bitwise_count(
            bitsets[candidates[:, None], nonzero_columns]
            & bitsets[member, nonzero_columns]
        ).sum(axis=1, dtype=np.int64)
        return (
            intersection_sizes * least.denominator
            >= (sizes[candidates] + sizes[member] - intersection_sizes)
            * least.numerator
        )

    return is_similar


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    index: MultiIndex,
    block_shingles: int,
) -> DataFrame:
    """Return the document key, ``n_shingles``, internal ``component`` label and ``component_id`` of each document."""
    texts = docs.withColumn("doc_id", F.col("doc_id").cast("bigint")).select(
        *doc_key_exprs(), "text"
    )
    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, symbols=index.symbols
    )
    signatures = materialize(
        texts.mapInArrow(signature_fn, from_arrow_schema(_SIGNATURE_SCHEMA))
    )
    representative = F.min(F.struct(*DOC_KEY_COLUMNS, "n_shingles", "signature")).alias(
        "example"
    )
    distinct_sets = (
        signatures.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(representative, F.min("doc_id").alias("least_id"))
    )
    nodes = materialize(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("node"),
            "set_hash",
            "least_id",
            "example.*",
        )
    )

    candidate_groups = index.neighbourhoods(
        nodes.select("node", "signature")
    ).withColumnRenamed("component", "group")
    members = materialize(
        nodes.selectExpr("node", "n_shingles AS weight", *DOC_KEY_COLUMNS).join(
            candidate_groups, "node"
        )
    )
    payloads = join_on_doc_key(
        texts, members.select(*DOC_KEY_COLUMNS, "node"), "inner"
    ).selectExpr("node", "text AS payload")
    predicate_factory = partial(
        _make_jaccard_predicate,
        shingle_words=shingle_words,
        least=Fraction(threshold).limit_denominator(),
    )
    linked_nodes = find_components_in_disjoint_groups(
        members.drop(*DOC_KEY_COLUMNS),
        materialize(payloads.distinct()),
        predicate_factory,
        block_shingles,
    )

    component = F.coalesce("component", "node").alias("component")
    set_components = materialize(
        nodes.join(linked_nodes, "node", "left").select(
            "set_hash", "least_id", component
        )
    )
    component_ids = set_components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = prepare_join_side(
        lookup(set_components, component_ids, ["component"]).drop("least_id")
    )
    return signatures.join(component_lookup, "set_hash", "left").select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        "component",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
