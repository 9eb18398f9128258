"""Substring deduplication: remove long passages that occur in an earlier document, using sharded suffix automata.

Matching every document against every shard's automaton would be quadratic, so passages are routed first. Each word
window has an anchor (its minimum k-gram hash, or minimizer), and each anchor has an owner (the first document that
contains it). Identical windows have the same owner, so a passage is only matched against its owner's shard, and text
that shares no anchor with another document is skipped. Routing only prunes candidates: the matching statistics alone
determine what is removed.

If all automata together fit within the broadcast limit, they are broadcast and passages are matched without a shuffle.
Otherwise, each shard is replicated only to the tasks that hold its passages. Words are compared by 64-bit hashes.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitlake.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_key_exprs,
    prepare_join_side,
    get_max_broadcast_bytes,
    merge_spans,
    collect_spans_by_document,
    text_or_empty,
)
from pitlake.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    find_maximal_matches,
)
from pitlake.llm.words import hash_ngrams, hash_words, iter_text_chunks, sliding_min
from pitlake.operators.joins import union_all
from pitlake.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_AUTOMATON_BYTES_PER_WORD = 84
# Ratio of words streamed per task to words per shard, chosen to amortise the cost of replicating a shard.
_STREAM_FACTOR = 8

_SPAN_FIELDS = [
    ("doc_id", pa.int64()),
    ("text_hash", pa.int64()),
    ("start", pa.int32()),
    ("end", pa.int32()),
]
_SPAN_SCHEMA = pa.schema(_SPAN_FIELDS)
_ANCHORED_SPAN_SCHEMA = pa.schema([*_SPAN_FIELDS, ("anchor", pa.int64())])


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 50, words_per_shard: int = 50_000
) -> DataFrame:
    """Remove every sequence of at least ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and matches are computed against the original input. Returns ``doc_id``,
    ``n_words``, the removed half-open word ``spans``, their total length ``n_removed`` and the remaining ``text``, in
    which each word keeps its trailing whitespace. Repeats within a document, or between rows with the same id, are
    kept. Rows with a null id are excluded from matching. A null text has no words and stays null.
    ``words_per_shard`` only affects task size.
    """
    valid_df = docs_df.where("doc_id IS NOT NULL").withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    passages_df = _partition_passages(
        valid_df.select(*doc_key_exprs(), F.lit(0).alias("offset"), "text"),
        window,
        words_per_shard,
    )
    repeated_spans_df = collect_spans_by_document(
        _find_repeated_spans(passages_df, window, words_per_shard)
    )

    gap_bounds_sql = (
        "array_prepend(spans.end, 0), array_append(spans.start, size(words))"
    )
    remaining_words_sql = f"flatten(zip_with({gap_bounds_sql}, (start, end) -> slice(words, start + 1, end - start)))"
    joined_df = join_on_doc_key(
        docs_df.select(*doc_key_exprs(), "text"), repeated_spans_df
    ).withColumn("words", _split_words_with_whitespace())
    return joined_df.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "zeroifnull(covered) AS n_removed",
        "coalesce(spans, array()) AS spans",
        f"if(spans IS NULL, text, array_join({remaining_words_sql}, '')) AS text",
    )


def _split_words_with_whitespace() -> Column:
    return F.regexp_extract_all(
        text_or_empty(), F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )


def _partition_passages(
    texts_df: DataFrame, window: int, words_per_shard: int
) -> DataFrame:
    """Return candidate duplicate and source passages, each keyed by an ``owner`` with a bounded amount of reference text.

    Thousands of variants of a text can share one owner and cause skew. Those passages are re-anchored on whole-window
    hashes, for which the owner's own text is the only reference needed.
    """
    passages_df = materialize(
        _find_candidate_passages(texts_df, window, gram=math.ceil(0.4 * window))
    )
    distinct_references_df = (
        passages_df.where("is_reference")
        .select("owner", "digest", "n_words")
        .distinct()
    )
    skewed_owners_df = prepare_join_side(
        distinct_references_df.groupBy("owner")
        .sum("n_words")
        .where(F.col("sum(n_words)") > words_per_shard)
    )
    if skewed_owners_df.isEmpty():
        return passages_df
    non_skewed_df, skewed_df = (
        passages_df.join(skewed_owners_df, "owner", how)
        for how in ("left_anti", "left_semi")
    )
    return non_skewed_df.unionByName(
        materialize(
            _find_candidate_passages(
                skewed_df.select(texts_df.columns), window, gram=window
            )
        )
    )


def _find_candidate_passages(texts_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Extract passages that share an anchor with another document. Each text starts ``offset`` words into its document."""
    segments_df = texts_df.select(
        *doc_key_exprs(), F.col("text_hash").alias("document_hash"), "offset", "text"
    )
    find_anchors = partial(_find_anchor_runs, window=window, gram=gram)
    runs_df = materialize(
        segments_df.select(*DOC_KEY_COLUMNS, "text").mapInArrow(
            find_anchors, from_arrow_schema(_ANCHORED_SPAN_SCHEMA)
        )
    )
    anchor_owners_df = runs_df.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")
    )
    is_reference = F.expr(
        "doc_id = owner" if gram == window else "doc_id < latest"
    ).alias("is_reference")
    shared_runs_df = runs_df.join(
        prepare_join_side(anchor_owners_df.where("owner < latest")), "anchor"
    )
    spans_df = merge_spans(
        shared_runs_df.select(*DOC_KEY_COLUMNS, "owner", "start", "end", is_reference),
        [*DOC_KEY_COLUMNS, "owner"],
        F.max("is_reference").alias("is_reference"),
    )
    return _extract_passages(segments_df, spans_df)


def _extract_passages(segments_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Extract the text of each span. The caller must materialize the result so ``salt`` is stable across task retries."""
    span_list = F.collect_list(F.struct("owner", "start", "end", "is_reference")).alias(
        "cuts"
    )
    joined_df = join_on_doc_key(
        segments_df, spans_df.groupBy(DOC_KEY_COLUMNS).agg(span_list), "inner"
    )
    # Without the explode, the optimizer would inline the split into the lambda below and recompute it for every span.
    tokenized_df = joined_df.withColumn(
        "words", F.explode(F.array(_split_words_with_whitespace()))
    )
    span_texts = F.expr(
        "transform(cuts, cut -> array_join(slice(words, cut.start + 1, cut.end - cut.start), ''))"
    )
    passages_df = tokenized_df.select(
        "doc_id",
        "document_hash",
        "offset",
        F.inline(F.arrays_zip("cuts", span_texts.alias("text"))),
    )
    return passages_df.selectExpr(
        "doc_id",
        "document_hash AS text_hash",
        "offset + cuts.start AS offset",
        "text",
        "xxhash64(text) AS digest",
        "cuts.end - cuts.start AS n_words",
        "cuts.owner",
        "cuts.is_reference",
        "xxhash64(monotonically_increasing_id()) AS salt",
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word span covered by each run of consecutive windows with the same anchor."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_chunks(batch["text"])
    ):
        hashes, offsets = hash_words(chunk["text"])
        anchors = sliding_min(hash_ngrams(hashes, gram), window - gram + 1)
        row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        starts = np.flatnonzero(
            row_indices[: len(anchors)] == row_indices[window - 1 :]
        )
        if len(starts):
            anchors = anchors[starts]
            row_indices = row_indices[starts]
            boundaries = np.flatnonzero(
                (anchors[1:] != anchors[:-1]) | (row_indices[1:] != row_indices[:-1])
            )
            first_windows = np.append(0, boundaries + 1)
            last_windows = np.append(boundaries, len(starts) - 1)
            starts -= offsets[row_indices]
            run_columns = (
                starts[first_windows],
                starts[last_windows] + window,
                anchors[first_windows].view(np.int64),
            )
            yield pa.record_batch(
                [
                    *chunk.select(DOC_KEY_COLUMNS)
                    .take(row_indices[first_windows])
                    .columns,
                    *run_columns,
                ],
                _ANCHORED_SPAN_SCHEMA,
            )


def _find_repeated_spans(
    passages_df: DataFrame, window: int, words_per_shard: int
) -> DataFrame:
    """Return the maximal spans that the passages share with earlier documents, as document-level word offsets."""
    references_df = passages_df.where("is_reference")
    probe_df = passages_df.where("doc_id > owner")
    total_words = (
        references_df.select("owner", "digest", "n_words")
        .distinct()
        .agg(F.zeroifnull(F.sum("n_words")))
        .first()[0]
    )
    shard_id = F.pmod(F.xxhash64("owner"), 1 + total_words // words_per_shard).alias(
        "shard"
    )
    references_df = references_df.groupBy(shard_id, "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    probe_df = probe_df.select(
        shard_id, *DOC_KEY_COLUMNS, "offset", "text", "n_words", "salt"
    )
    if total_words * _AUTOMATON_BYTES_PER_WORD <= get_max_broadcast_bytes(
        passages_df.sparkSession
    ):
        return _match_by_broadcast(references_df, probe_df, window)
    return _match_by_replication(
        references_df, probe_df, window, _STREAM_FACTOR * words_per_shard
    )


def _match_by_broadcast(
    references_df: DataFrame, probe_df: DataFrame, window: int
) -> DataFrame:
    def build_serialized_automaton(references: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": references["shard"][:1],
                "arrays": [pickle.dumps(tuple(_build_shard_automaton(references)))],
            }
        )

    serialized_automata = (
        references_df.groupBy("shard")
        .applyInArrow(build_serialized_automaton, "shard bigint, arrays binary")
        .collect()
    )
    automata = probe_df.sparkSession.sparkContext.broadcast(
        {shard_id: pickle.loads(payload) for shard_id, payload in serialized_automata}
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_passages(automata.value, batch, window).to_batches()

    return probe_df.mapInArrow(match_partition, from_arrow_schema(_SPAN_SCHEMA))


def _match_by_replication(
    references_df: DataFrame, probe_df: DataFrame, window: int, words_per_task: int
) -> DataFrame:
    def match_group(group: pa.Table) -> pa.Table:
        references = group.filter(group["offset"].is_null())
        passages = group.filter(group["offset"].is_valid())
        return _match_passages(
            {group["shard"][0].as_py(): _build_shard_automaton(references)},
            passages,
            window,
        )

    replica_counts_df = prepare_join_side(
        probe_df.groupBy("shard").agg(
            F.ceil(F.sum("n_words") / words_per_task).alias("copies")
        )
    )
    salted_df = probe_df.join(replica_counts_df, "shard").withColumn(
        "copy", F.pmod("salt", "copies")
    )
    replicated_df = references_df.join(replica_counts_df, "shard").withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )
    return (
        union_all([salted_df, replicated_df])
        .groupBy("shard", "copy")
        .applyInArrow(match_group, from_arrow_schema(_SPAN_SCHEMA))
    )


def _iter_word_hashes(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[int]]:
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    for row_slice in iter_text_chunks(texts):
        hashes, offsets = hash_words(texts[row_slice])
        yield from (
            word_hashes.tolist() for word_hashes in np.split(hashes, offsets[1:-1])
        )


def _build_shard_automaton(references: pa.Table) -> SuffixAutomaton:
    sorted_references = references.sort_by("doc_id")
    return build_automaton(
        zip(
            sorted_references["doc_id"].to_pylist(),
            _iter_word_hashes(sorted_references["text"]),
        )
    )


def _match_passages(
    automata: dict[int, SuffixAutomaton],
    passages: pa.Table | pa.RecordBatch,
    window: int,
) -> pa.Table:
    passage_keys = zip(
        *(passages[name].to_pylist() for name in ("shard", *DOC_KEY_COLUMNS, "offset"))
    )
    spans = [
        {
            "doc_id": doc_id,
            "text_hash": text_hash,
            "start": offset + start,
            "end": offset + end,
        }
        for (shard_id, doc_id, text_hash, offset), word_hashes in zip(
            passage_keys, _iter_word_hashes(passages["text"])
        )
        for start, end in find_maximal_matches(
            automata[shard_id], word_hashes, doc_id, window
        )
    ]
    return pa.Table.from_pylist(spans, _SPAN_SCHEMA)
