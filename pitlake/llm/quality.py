"""Document quality classifier: random-indexing word vectors, mean-pooled per document and fed to a calibrated MLP.

Each word is hashed to a sparse random index vector. Its word vector combines that with the index vectors of its context
words (Kanerva, Kristoferson and Holst, 2000) and of its word shape, so words with similar contexts or shapes get similar
vectors, even when out of vocabulary. Runs of punctuation and of digits also count as words. Scoring depends only on the
text and requires no shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.frames import prepare_join_side
from pitlake.llm.network import MLPClassifier, fit_mlp
from pitlake.llm.words import hash_strings, hash_words, iter_text_chunks
from pitlake.scratch import materialize

DEFAULT_QUALITY_THRESHOLD = 0.3

# Words are hashed into a fixed-size embedding table, which caps the model at 8 MB.
_ROWS, _DIMENSIONS, _NONZEROS = 1 << 15, 64, 4
# A word's shape is the first pattern it matches, or a fallback. It equals the embedding index modulo _NUM_WORD_SHAPES.
_WORD_SHAPE_PATTERNS = (
    r"^[.,;:?!'\"()-]$",
    r"^[[:punct:]]",
    r"^[0-9]",
    r"^\p{Lu}{2}",
    r"^\p{Lu}",
    r"^.{1,3}$",
    r"^.{4,7}$",
)
_NUM_WORD_SHAPES = len(_WORD_SHAPE_PATTERNS) + 1
_CONTEXT_WINDOW = 2
_NUM_FEATURES = _DIMENSIONS + _CONTEXT_WINDOW + 2
_POOLING_CHUNK_WORDS = 1 << 14


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: MLPClassifier

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality. Null and empty texts are scored as having no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(
                    _extract_features(texts, self.word_vectors)
                ).round(12)
            )

        return F.arrow_udf(score_batch, "double")(text)

    def save(self, path: str) -> None:
        """Save the model as a NumPy archive. ``path`` should end in ``.npz``."""
        np.savez(path, word_vectors=self.word_vectors, **self.network._asdict())

    @classmethod
    def load(cls, path: str) -> "QualityModel":
        with np.load(path) as archive:
            return cls(
                archive["word_vectors"],
                MLPClassifier(*(archive[name] for name in MLPClassifier._fields)),
            )


def train_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train the word vectors and classifier on the full text of at most ``max_examples`` labelled documents.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values and null ids are ignored, and
    conflicting labels resolve to 0. Examples are sampled by a hash of the id and deduplicated.
    With no examples, every score is 0.5.
    """
    valid_labels_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = prepare_join_side(
        matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_df = docs_df.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    examples_df = materialize(
        labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    word_vectors = _learn_word_vectors(examples_df)

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return _to_list_array(_extract_features(texts, word_vectors))

    features_df = examples_df.select(
        "doc_id",
        "label",
        F.arrow_udf(featurize_batch, "array<double>")("text").alias("features"),
    )
    table = features_df.toArrow().sort_by("doc_id")
    return QualityModel(
        word_vectors,
        fit_mlp(
            _to_matrix(table["features"], _NUM_FEATURES), table["label"].to_numpy()
        ),
    )


def score_quality(
    docs_df: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0)."""
    scored_df = docs_df.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs_df: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter ``docs_df`` to the rows that score at least ``threshold``."""
    return docs_df.filter(model.score("text") >= threshold)


def _iter_embedding_indices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts, yield the embedding index of every word and the offsets that delimit each text."""
    for chunk in iter_text_chunks(texts):
        yield hash_words(
            pc.replace_substring_regex(texts[chunk], r"[[:punct:]]+|[0-9]+", r" \0 "),
            _hash_to_embedding_indices,
        )


def _hash_to_embedding_indices(words: pa.Array) -> np.ndarray:
    matches = [
        pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
        for pattern in _WORD_SHAPE_PATTERNS
    ]
    shape_ids = np.select(
        matches, range(len(_WORD_SHAPE_PATTERNS)), len(_WORD_SHAPE_PATTERNS)
    )
    return (hash_strings(words) % np.uint64(_ROWS // _NUM_WORD_SHAPES)).astype(
        np.intp
    ) * _NUM_WORD_SHAPES + shape_ids


def _build_random_index() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the index vectors' non-zero entries, each with shape (_NONZEROS, _ROWS)."""
    rng = np.random.RandomState(0)
    stride = _DIMENSIONS // _NONZEROS
    dimensions = (
        rng.randint(stride, size=(_NONZEROS, _ROWS))
        + stride * np.arange(_NONZEROS)[:, None]
    )
    return dimensions, 2 * rng.randint(2, size=(_NONZEROS, _ROWS)) - 1


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((_ROWS, _DIMENSIONS), np.int64)
    index_entries = list(zip(*_build_random_index()))
    for indices, offsets in (
        chunk for batch in batches for chunk in _iter_embedding_indices(batch["text"])
    ):
        text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for distance in range(1, _CONTEXT_WINDOW + 1):
            pair_starts = np.flatnonzero(text_ids[:-distance] == text_ids[distance:])
            row_offsets = (
                indices[np.concatenate((pair_starts, pair_starts + distance))]
                * _DIMENSIONS
            )
            context_indices = indices[
                np.concatenate((pair_starts + distance, pair_starts))
            ]
            for dimensions, signs in index_entries:
                np.add.at(
                    sums.reshape(-1),
                    row_offsets + dimensions[context_indices],
                    signs[context_indices],
                )
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows, "sums": _to_list_array(sums[nonzero_rows])}
    )


def _learn_word_vectors(examples_df: DataFrame) -> np.ndarray:
    partial_sums_df = examples_df.select("text").mapInArrow(
        _sum_context_vectors, "row bigint, sums array<bigint>"
    )
    elementwise_sum = F.expr(
        f"array({', '.join(f'sum(sums[{dimension}])' for dimension in range(_DIMENSIONS))})"
    )
    totals = (
        partial_sums_df.groupBy("row")
        .agg(elementwise_sum.cast("array<float>").alias("sums"))
        .toArrow()
        .sort_by("row")
    )
    return _build_word_vectors(
        totals["row"].to_numpy(), _to_matrix(totals["sums"], _DIMENSIONS)
    )


def _build_word_vectors(
    observed_indices: np.ndarray, context_sums: np.ndarray
) -> np.ndarray:
    vectors, (dimensions, signs) = (
        np.zeros((_ROWS, _DIMENSIONS), np.float32),
        _build_random_index(),
    )
    vectors[np.arange(_ROWS), dimensions] = signs / np.sqrt(_NONZEROS)
    vectors += vectors[np.arange(_ROWS) % _NUM_WORD_SHAPES]
    if len(observed_indices):
        # Frequent words co-occur with everything, so mean-centre the context vectors to keep the word-specific signal.
        context_vectors = _normalize_rows(context_sums)
        vectors[observed_indices] += context_vectors - context_vectors.mean(axis=0)
    return _normalize_rows(vectors)


def _extract_features(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    indices_per_text = (
        indices[start:end]
        for indices, offsets in _iter_embedding_indices(texts)
        for start, end in pairwise(offsets)
    )
    return np.reshape(
        [_pool_word_vectors(indices, word_vectors) for indices in indices_per_text],
        (len(texts), _NUM_FEATURES),
    )


def _pool_word_vectors(indices: np.ndarray, word_vectors: np.ndarray) -> np.ndarray:
    """Return the mean word vector, its norm, the repeat rate at each context distance, and the inverse text length.

    Means are smoothed with a pseudocount, because estimates from very short texts are noisy.
    """
    vector_sum = np.zeros(_DIMENSIONS)
    for start in range(0, len(indices), _POOLING_CHUNK_WORDS):
        vector_sum += word_vectors.take(
            indices[start : start + _POOLING_CHUNK_WORDS], axis=0
        ).sum(axis=0)
    repeat_counts = [
        2 * np.count_nonzero(indices[lag:] == indices[:-lag])
        for lag in range(1, _CONTEXT_WINDOW + 1)
    ]
    return (
        4
        * np.concatenate(
            (vector_sum, [np.sqrt(vector_sum @ vector_sum), *repeat_counts, 1])
        )
        / (len(indices) + 3)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.reshape(-1)
    )


def _to_matrix(list_array: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(-1, num_columns)
