"""A multi-index Hamming join over signatures with one byte per symbol (Norouzi, Punjani and Fleet, 2012).

A signature is split into chunks. By the pigeonhole principle, two signatures that differ in at most ``radius`` symbols
have a chunk with at most ``chunk_errors`` differences. Each chunk is indexed once for every combination of that many
positions, with those positions masked, so every such pair shares a bucket key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.llm.frames import prepare_join_side
from pitlake.llm.linking import OversizedGroups, LinkPredicate, find_linked_components
from pitlake.scratch import materialize

# Expected number of members sampled from a block-sized bucket when detecting hot keys.
_MEMBER_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index for Hamming distance search. ``block_rows`` only affects task size, not the result."""

    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1
    block_rows: int = 1000

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 7:
            raise ValueError(
                "a chunk has at most 7 symbols, and more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return each ``node`` that has a neighbour within ``radius``, with its connected ``component``.

        A component is labelled with its smallest node. ``signatures`` must be materialized and contain a unique bigint
        ``node`` and its binary ``signature``.
        """
        hot_keys = prepare_join_side(self._crowded_keys(signatures))
        oversized_groups = None
        members = materialize(
            _get_regular_buckets(
                self._entries(signatures).join(hot_keys, "key", "left_anti")
            )
        )
        candidate_nodes = members.select("node")
        if not hot_keys.isEmpty():

            def with_groups(nodes: DataFrame) -> DataFrame:
                return (
                    self._entries(nodes)
                    .join(hot_keys, "key", "left_semi")
                    .withColumnRenamed("key", "group")
                )

            primary_groups = (
                with_groups(signatures)
                .groupBy("node")
                .agg(F.min("group").alias("home"), F.lit(1).alias("weight"))
            )
            oversized_groups = OversizedGroups(
                materialize(signatures.join(primary_groups, "node")), with_groups
            )
            candidate_nodes = candidate_nodes.union(
                oversized_groups.nodes.select("node")
            )
        payloads = signatures.join(
            candidate_nodes.distinct(), "node", "left_semi"
        ).selectExpr("node", "signature AS payload")
        predicate_factory = partial(_make_hamming_predicate, radius=self.radius)
        return find_linked_components(
            members,
            oversized_groups,
            materialize(payloads),
            predicate_factory,
            self.block_rows,
        )

    def _entries(self, signatures: DataFrame) -> DataFrame:
        """Explode each row into one index entry per bucket ``key`` of its signature."""
        chunk_size = self.chunk_symbols
        masked_positions = combinations(range(chunk_size), self.chunk_errors)
        masks = ", ".join(
            f"{~sum(0xFF << 8 * position for position in positions)}L"
            for positions in masked_positions
        )
        chunk_value_sql = f"bigint(conv(hex(substring(signature, chunk * {chunk_size} + 1, {chunk_size})), 16, 10))"
        chunk_array_sql = (
            f"transform(sequence(0, {self.chunks - 1}), chunk -> {chunk_value_sql})"
        )
        other_columns = signatures.drop("signature").columns
        return (
            signatures.selectExpr(
                *other_columns, f"posexplode({chunk_array_sql}) AS (chunk, value)"
            )
            .withColumn("mask", F.expr(f"explode(array({masks}))"))
            .selectExpr("xxhash64(chunk, mask, value & mask) AS key", *other_columns)
        )

    def _crowded_keys(self, signatures: DataFrame) -> DataFrame:
        """Detect hot keys, which are too frequent for a single task, from a sample.

        This only determines how a key is processed, so sampling error never drops an entry.
        """
        sample = signatures.sample(
            min(1.0, _MEMBER_SAMPLE_SIZE / self.block_rows), seed=0
        )
        key_counts = self._entries(sample).groupBy("key").count()
        return key_counts.filter(
            F.col("count") >= min(_MEMBER_SAMPLE_SIZE, self.block_rows)
        ).select("key")


def _get_regular_buckets(entries: DataFrame) -> DataFrame:
    """Return ``group`` and ``node`` for buckets with at least two members, deduplicating identical buckets."""
    bucket_window = Window.partitionBy("key").orderBy("key")
    has_other_members = F.coalesce(
        F.lag("node").over(bucket_window), F.lead("node").over(bucket_window)
    ).isNotNull()
    colliding_entries = entries.withColumn("has_company", has_other_members).filter(
        "has_company"
    )
    buckets = colliding_entries.groupBy("key").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    return (
        buckets.groupBy("nodes")
        .agg(F.min("key").alias("group"))
        .select("group", F.explode("nodes").alias("node"))
    )


def _make_hamming_predicate(signatures: Sequence[bytes], radius: int) -> LinkPredicate:
    symbols = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    return (
        lambda member, candidates: (symbols[candidates] != symbols[member]).sum(
            axis=1, dtype=np.uint16
        )
        <= radius
    )
