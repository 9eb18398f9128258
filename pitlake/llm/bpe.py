"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

The distinct pre-tokens in each chunk of a few megabytes are stored in one linked list of bytes. A ``BucketQueue``
holds the positions of all adjacent pairs keyed by merge rank, and all merges of the lowest rank are applied together.
Input is never rescanned, so a million-byte pre-token costs no more per byte than a short one.
Encoding and decoding both run in the scan stage, without a shuffle.
"""

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.frames import TEXT_BATCH_BYTES
from pitlake.llm.rank_queue import BucketQueue
from pitlake.llm.words import iter_text_chunks

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Larger chunks deduplicate more pre-tokens but need about 25x their size in memory. The headroom allows for a
# batch exceeding its size limit by its last text.
_CHUNK_BYTES = TEXT_BATCH_BYTES * 9 // 8
_DECODE_BATCH_ROWS = 256


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        # Sentinel id for pre-token separators, positions removed by a merge, and pairs with no merge.
        self._none = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(self._none)], pa.binary()
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged_ids = zip(*merges, (np.iinfo(np.int64).max, self._none))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    @classmethod
    def from_file(
        cls,
        name: str = MULTILINGUAL_RANKS_FILE,
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        """Load a file with one base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, without special tokens. Null or empty text yields an empty array."""
        return F.arrow_udf(lambda texts: self.encode_batch(texts), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null ids, or any out-of-vocabulary id, yield null."""
        return F.arrow_udf(lambda id_lists: self.decode_batch(id_lists), "binary")(ids)

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text)."""

        def encode_and_verify(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_text_chunks(batch["text"], _CHUNK_BYTES)
            ):
                ids = self._encode_portion(chunk["text"])
                round_trip_ok = pc.equal(
                    self.decode_batch(ids),
                    chunk["text"].fill_null("").cast(pa.binary()),
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "token_ids": ids,
                        "round_trip": round_trip_ok,
                    }
                )

        texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
        encoded_df = texts_df.mapInArrow(
            encode_and_verify, "doc_id bigint, token_ids array<int>, round_trip boolean"
        )
        return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        chunks = [
            self._encode_portion(texts[rows])
            for rows in iter_text_chunks(texts, _CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode_batch(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        chunks = [
            self._decode_portion(id_lists[row : row + _DECODE_BATCH_ROWS])
            for row in range(0, len(id_lists), _DECODE_BATCH_ROWS)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _encode_portion(self, texts: pa.Array) -> pa.ListArray:
        pre_token_index: dict[str, int] = defaultdict(count().__next__)
        indices, offsets = array("i"), [0]
        for text in texts:
            indices.extend(
                map(
                    pre_token_index.__getitem__,
                    self._pattern.findall(text.as_py() or "", concurrent=False),
                )
            )
            offsets.append(len(indices))
        encoded = self._encode_pre_tokens(
            [piece.encode() for piece in pre_token_index]
        ).take(np.asarray(indices))
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    def _encode_pre_tokens(self, pieces: list[bytes]) -> pa.ListArray:
        # A pre-token found in the vocabulary maps directly to that token, even if no merge sequence would produce it.
        vocab_ids = np.fromiter(
            (self._ranks.get(piece, self._none) for piece in pieces),
            np.int32,
            len(pieces),
        )
        in_vocab = vocab_ids != self._none
        pieces = [
            b"?" if is_known else piece
            for piece, is_known in zip(pieces, in_vocab.tolist())
        ]
        separator_positions = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        tokens = self._byte_ids[np.frombuffer(b" ".join([b"", *pieces, b""]), np.uint8)]
        tokens[separator_positions] = self._none
        tokens[separator_positions[:-1][in_vocab] + 1] = vocab_ids[in_vocab]
        self._merge(tokens)
        token_positions = np.flatnonzero(tokens != self._none)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, separator_positions).astype(np.int32),
            tokens[token_positions],
        )

    def _merge(self, tokens: np.ndarray) -> None:
        """Apply BPE merges in place, lowest rank first and left to right within a rank."""
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._merge_ranks(tokens[:-1], tokens[1:])
        queue = BucketQueue(self._none)
        queue.push(pair_ranks, positions[:-1])
        while queue:
            rank, candidates = queue.pop()
            candidates = candidates[pair_ranks[candidates] == rank]
            if not len(candidates):
                continue
            candidates.sort()
            merge_pos = _drop_overlapping_merges(candidates, next_pos)
            left, removed = prev_pos[merge_pos], next_pos[merge_pos]
            right, left_tokens = next_pos[removed], tokens[left]
            adjacent = np.flatnonzero(left[1:] == removed[:-1])
            left[adjacent + 1], left_tokens[adjacent + 1] = merge_pos[adjacent], rank
            left_ranks, right_ranks = self._merge_ranks(
                left_tokens, rank
            ), self._merge_ranks(rank, tokens[right])

            # A merge can enable a lower-rank merge, which must be applied before the rest of this bucket.
            preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
            if len(preempting):
                truncated = (
                    values[: preempting[0] + 1]
                    for values in (
                        merge_pos,
                        left,
                        removed,
                        right,
                        left_ranks,
                        right_ranks,
                    )
                )
                merge_pos, left, removed, right, left_ranks, right_ranks = truncated
                deferred = candidates[candidates > merge_pos[-1]]
                queue.push(pair_ranks[deferred], deferred)

            tokens[merge_pos], tokens[removed], next_pos[merge_pos], prev_pos[right] = (
                rank,
                self._none,
                right,
                merge_pos,
            )
            pair_ranks[removed], pair_ranks[merge_pos], pair_ranks[left] = (
                self._none,
                right_ranks,
                left_ranks,
            )
            queue.push(
                np.concatenate((left_ranks, right_ranks)),
                np.concatenate((left, merge_pos)),
            )

    def _merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self._none
        )

    def _decode_portion(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= self._none)))
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def _drop_overlapping_merges(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other merge in a run such as ``aaaaa``, where each merge consumes the next pair's first token."""
    overlaps_next = next_pos[positions[:-1]] == positions[1:]
    if not overlaps_next.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps_next), 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]
