"""Named Parquet tables with idempotent writes that are safe to retry after a failure.

A table's folder holds ``data`` (plain Parquet, registered in the catalog), ``progress`` (checkpoints
of the streams that write to it) and ``staging`` (uncommitted output). Within ``data``, append-only tables
have one folder per load, and all other tables are partitioned by period. A table supports only one writer
at a time; see ``pitlake.sources.lease``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from pitlake.functions.conversions import utc_date
from pitlake.locations import UNLIMITED_FILE_AGE, Location
from pitlake.operators.conform import conform_to_schema
from pitlake.operators.layout import cluster_by_range
from pitlake.operators.sieve import split_by_bloom_filter, split_by_key_hashes
from pitlake.scratch import Scratch, materialize
from pitlake.session import is_broadcastable, releasing_shuffles

PERIODS = ("year", "quarter", "month", "week")

# Partition folders are named like ``period_month=2024-03-01``, so the granularity can be inferred from the paths.
_PERIOD_PREFIX = "period_"
_NO_PERIOD = "none"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_SUPERSEDED = "_SUPERSEDED"
_MAX_ROWS_PER_FILE = 20_000_000
_ROW_GROUP_BYTES = 16 * 2**20
# A marker file in each partition counts the in-place merges since the partition was last reclustered.
_IN_PLACE_MERGES_PREFIX = "_merges_in_place_"
_MAX_IN_PLACE_MERGES = 3
# Without a shuffle, every task may write a file to every partition.
_MAX_IN_PLACE_PERIODS = 100


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and file layout.

    ``columns`` is a DDL column list. ``period_of`` names the column to partition by: either a date or timestamp,
    truncated to its calendar period, or a column such as a season that is used as is. Changes to recent data then
    leave older partitions untouched. ``cluster_by`` sets the sort order within files.
    """

    name: str
    comment: str
    columns: str
    period_of: str | None = None
    cluster_by: tuple[str, ...] = ()

    @classmethod
    def like(
        cls, rows: DataFrame, name: str, comment: str, **layout: object
    ) -> TableSpec:
        """Create a table spec with the schema of ``rows``."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema
        )
        return cls(name, comment, columns, **layout)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Table:
    """A stored table. Get one from ``Zone.table``, which creates it if it is missing."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        folder: Location,
        period: str,
    ):
        self.spark = spark
        self.spec = spec
        self.name = name
        self._data = folder / "data"
        self._staging = folder / "staging"
        self._progress = folder / "progress"
        self._change_marker = folder / "changed"
        self._period_if_empty = period

    def create_if_missing(self) -> None:
        """Register the table in the catalog. Raises if the name is already registered at another location."""
        self._data.make_folder()
        if self.spark.catalog.tableExists(self.name):
            describe_row = self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.name}
            ).first()
            catalog_location = Location(
                self.spark, unquote(json.loads(describe_row[0])["location"])
            ).qualified()
            if str(catalog_location) != str(self._data):
                raise ValueError(
                    f"the catalog has {self.name} at {catalog_location}, not at {self._data}"
                )
            self.spark.catalog.refreshTable(self.name)
            return
        self.spark.catalog.createTable(
            self.name,
            path=str(self._data),
            source="parquet",
            schema=self.spec.schema,
            description=self.spec.comment,
            recursiveFileLookup="true",
        )

    def is_empty(self) -> bool:
        """Return whether the table has no load or partition folders. Does not trigger a job."""
        return not any(
            entry.name.startswith(("load-", _PERIOD_PREFIX))
            for entry in self._data.children()
        )

    def is_settled(self) -> bool:
        """Return False while a merge is overwriting the table, or if that overwrite was interrupted."""
        return not self._unpublished_merges()

    def require_settled(self) -> None:
        if not self.is_settled():
            raise RuntimeError(
                f"{self.name} is in the middle of a merge; let the load finish first"
            )

    def changed_at(self) -> float:
        """Return the start time of the latest write in epoch seconds, or 0 if the table was never written."""
        return self._change_marker.modified_at()

    def period(self) -> Column:
        """Return the expression that derives a row's partition value, as a string, from the ``period_of`` column."""
        if not self.spec.period_of:
            return F.lit(_NO_PERIOD)
        value = F.col(self.spec.period_of)
        data_type = self.spec.schema[self.spec.period_of].dataType
        if data_type in (DateType(), TimestampType(), TimestampNTZType()):
            value = F.trunc(
                utc_date(value) if data_type == TimestampType() else value, self._unit()
            )
        return F.coalesce(value.cast("string"), F.lit(_NO_PERIOD))

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``. These are calendar periods, so the result is small."""
        return rows.select(F.collect_set(self.period())).first()[0]

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def stream(self) -> DataFrame:
        """Read an append-only table as a stream."""
        return self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE).table(
            self.name
        )

    def stream_without_rests(self) -> DataFrame:
        """Like ``stream``, but skip the rows re-appended by ``take_out``, for consumers that already processed them."""
        return self.stream().filter(
            ~F.col("_metadata.file_path").rlike("/load-rest-[0-9a-f]{32}/[^/]+$")
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows that were appended under ``load_id``."""
        return self._read_folders([self._data / f"load-{load_id}"])

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the given partitions without opening any other files."""
        return self._read_folders(self._folders_of(periods))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on all of its columns, using null-safe equality.

        Key hashes are matched first, so only the key columns are scanned in partitions with no match, and few
        non-matching rows are shuffled in full.
        """
        stored_df = self.read()
        if is_broadcastable(stored_df):
            return _null_safe_filter_join(stored_df, keys_df)
        key_hash = F.xxhash64(*keys_df.columns).alias("hash")
        hashes_df = stored_df.select(key_hash, self.period().alias("period"))
        matched_df = materialize(
            hashes_df.join(keys_df.select(key_hash).hint("merge"), "hash", "left_semi")
        )
        stored_df = self.read_periods(
            matched_df.select(F.collect_set("period")).first()[0]
        )
        return _null_safe_filter_join(
            *(
                split_by_key_hashes(df, keys_df.columns, matched_df.select("hash"))[0]
                for df in (stored_df, keys_df)
            )
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Append ``rows`` unless ``load_id`` already exists. Return whether they were appended.

        Files become visible only after all of them are written, and are never rewritten.
        """
        folder_name = f"load-{load_id or uuid.uuid4().hex}"
        staging_dir = self._staging / folder_name
        target_dir = self._data / folder_name
        is_new = not target_dir.exists()
        with self._changing():
            if is_new:
                _create_writer(conform_to_schema(rows, self.spec.schema)).mode(
                    "overwrite"
                ).parquet(str(staging_dir))
                staging_dir.move_to(target_dir)
            # Folder moves are not atomic on object stores, so an earlier attempt may have left files in staging.
            for file in staging_dir.children():
                if not (target_dir / file.name).exists():
                    file.move_to(target_dir / file.name)
        return is_new

    def take_out(self, condition: Column, label: str) -> None:
        """Delete the rows matching ``condition`` by truncating the affected loads and re-appending their other rows.

        After a failure, retry with the same ``label``. Streaming readers receive the retained rows again.
        """
        load_id_col = F.regexp_extract("_metadata.file_path", "/load-([^/]+)/[^/]+$", 1)
        for load_id in map(
            unquote,
            self.read().filter(condition).select(F.collect_set(load_id_col)).first()[0],
        ):
            retained_df = self.read_load(load_id).filter(~condition.eqNullSafe(True))
            self.append(retained_df, f"rest-{_compute_digest(load_id, label)}")
            with self._changing():
                self._make_empty(self._data / f"load-{load_id}")

    def replace(
        self,
        rows: DataFrame,
        periods: Collection[str] | None = None,
        files: int | None = None,
        in_place: bool = False,
    ) -> None:
        """Overwrite the partitions in ``periods`` (default: all) with ``rows``, which must not read from this table.

        Spark swaps partition folders only after all rows are written, so a failed job leaves the old data intact.
        ``in_place`` skips the shuffle: each file is sorted by the clustering columns, but file ranges may overlap.
        """
        partition_col = _PERIOD_PREFIX + self._unit()
        rows = conform_to_schema(rows, self.spec.schema).withColumn(
            partition_col, self.period()
        )
        if in_place:
            rows = rows.sortWithinPartitions(partition_col, *self.spec.cluster_by)
        elif self.spec.cluster_by:
            rows = cluster_by_range(rows, [partition_col, *self.spec.cluster_by], files)
        elif self.spec.period_of:
            rows = rows.hint("rebalance", partition_col)
        superseded_dirs = [
            folder
            for name, folder in _list_period_partitions(self._data).items()
            if periods is None or name in periods
        ]
        writer = _create_writer(rows).options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=_MAX_ROWS_PER_FILE
        )
        with self._changing():
            for folder in superseded_dirs:
                (folder / _SUPERSEDED).touch()
            writer.parquet(str(self._data), mode="overwrite", partitionBy=partition_col)
            # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
            for folder in superseded_dirs:
                if (folder / _SUPERSEDED).exists():
                    self._make_empty(folder)

    def refresh(self, rows: DataFrame, sources: Sequence[Table]) -> None:
        """Overwrite the table with ``rows``, unless no table in ``sources`` has changed since the last refresh."""
        marker = self._origin_marker(
            _NO_PERIOD, *(source.changed_at() for source in sources)
        )
        if not marker.exists():
            self.replace(rows)
            marker.touch()

    def refresh_periods(
        self, source: Table, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute with ``transform_fn`` the partitions whose files in ``source`` changed since the last refresh."""
        source_dirs = _list_period_partitions(source._data)
        source_files = {
            name: sorted(file.name for file in folder.children())
            for name, folder in source_dirs.items()
        }
        markers = {
            name: self._origin_marker(name, source_files.get(name))
            for name in {*source_files, *_list_period_partitions(self._data)}
        }
        stale_periods = [
            name for name, marker in markers.items() if not marker.exists()
        ]
        if stale_periods:
            source_df = source.read_periods(stale_periods)
            in_place = not self.spec.cluster_by and _can_skip_shuffle(
                source_df, stale_periods
            )
            self.replace(transform_fn(source_df), stale_periods, in_place=in_place)
            for name in stale_periods:
                markers[name].touch()

    def merge(
        self,
        match_fn: Callable[[], DataFrame],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the stored rows that ``match_fn`` returns with ``merge_fn(matched_rows)``. Rows must be unique.

        Only partitions with changed rows are rewritten. ``merge_fn`` must be idempotent, which makes
        replays safe. The new data is staged before anything is overwritten, so an interrupted overwrite
        can always be completed.

        Unchanged rows in large partitions are not shuffled. After a few such in-place merges, the next one fully
        reclusters the partitions, so files with overlapping ranges do not accumulate.
        """
        if any(
            folder.name.startswith("bucket_of_") for folder in self._data.children()
        ):
            raise RuntimeError(
                f"{self.name} has the hash buckets of version 0.1; rebuild the lakehouse once"
            )
        self._finish_stopped_merges()
        with releasing_shuffles(self.spark), Scratch():
            if self.is_empty():
                self.replace(merge_fn(self._read_folders([])))
                return
            matched_df = materialize(match_fn().select(self.spec.schema.names))
            removed_df, added_df = _diff_rows(
                matched_df,
                materialize(conform_to_schema(merge_fn(matched_df), self.spec.schema)),
            )
            periods = self.periods_of(removed_df.union(added_df))
            if not periods:
                return
            staging_dir = self._staging.new_child("merge")
            existing_df = self.read_periods(periods)
            merge_count = (
                self._merges_in_place(periods) + 1
                if _can_skip_shuffle(existing_df, periods)
                else 0
            )
            candidates_df, unmatched_df = split_by_bloom_filter(existing_df, removed_df)
            merged_df = (
                _null_safe_filter_join(candidates_df, removed_df, "left_anti")
                .union(unmatched_df)
                .union(added_df)
            )
            _create_writer(merged_df).parquet(str(staging_dir / "rows"))
        for name in periods:
            (staging_dir / f"{_PERIOD_PREFIX}={name}").make_folder()
        (staging_dir / _STAGED).touch()
        self._publish(
            staging_dir, merge_count if merge_count <= _MAX_IN_PLACE_MERGES else 0
        )
        staging_dir.remove(first=_STAGED)

    def merge_keys(
        self, keys_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Run ``merge`` on the rows that ``read_keys`` returns for ``keys_df``."""
        self.merge(lambda: self.read_keys(keys_df), merge_fn)

    def reset(self) -> None:
        """Truncate the table and reset the checkpoints of the streams that write to it."""
        for staging_dir in self._unpublished_merges():
            (staging_dir / _PUBLISHED).touch()
        if any(self._data.children()):
            with self._changing():
                self._make_empty(self._data)
        (self._progress / str(self._generation() + 1)).make_folder()

    def checkpoint(self, flow_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return str(self._progress / str(self._generation()) / flow_name)

    def _generation(self) -> int:
        return max(
            (int(folder.name) for folder in self._progress.children()), default=0
        )

    def _publish(self, staging_dir: Location, merges_in_place: int = 0) -> None:
        periods = _list_period_partitions(staging_dir)
        self.replace(
            self._read_folders([staging_dir / "rows"]),
            periods,
            in_place=merges_in_place > 0,
        )
        if merges_in_place:
            for folder in self._folders_of(periods):
                (folder / f"{_IN_PLACE_MERGES_PREFIX}{merges_in_place}").touch()

    def _merges_in_place(self, periods: Collection[str]) -> int:
        file_names = (
            file.name
            for folder in self._folders_of(periods)
            for file in folder.children()
        )
        counts = (
            int(name.removeprefix(_IN_PLACE_MERGES_PREFIX))
            for name in file_names
            if name.startswith(_IN_PLACE_MERGES_PREFIX)
        )
        return max(counts, default=0)

    def _folders_of(self, periods: Collection[str]) -> list[Location]:
        return [
            folder
            for name, folder in _list_period_partitions(self._data).items()
            if name in periods
        ]

    def _finish_stopped_merges(self) -> None:
        for staging_dir in self._unpublished_merges():
            self._publish(staging_dir)
            (staging_dir / _PUBLISHED).touch()

    def _unpublished_merges(self) -> list[Location]:
        merge_dirs = (
            folder
            for folder in self._staging.children()
            if folder.name.startswith("merge-")
        )
        return [
            folder
            for folder in merge_dirs
            if (folder / _STAGED).exists() and not (folder / _PUBLISHED).exists()
        ]

    def _read_folders(self, folders: Iterable[Location]) -> DataFrame:
        paths = list(map(str, folders))
        df = self.spark.read.schema(self.spec.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)

    def _make_empty(self, folder: Location) -> None:
        self._read_folders([]).write.mode("overwrite").parquet(str(folder))

    def _unit(self) -> str:
        for folder in self._data.children():
            if folder.name.startswith(_PERIOD_PREFIX):
                return folder.name.removeprefix(_PERIOD_PREFIX).partition("=")[0]
        return self._period_if_empty

    def _origin_marker(self, period: str, *source_state: object) -> Location:
        """Return the marker file that fingerprints a partition's inputs. Overwriting the partition deletes it."""
        return (
            self._data
            / f"{_PERIOD_PREFIX}{self._unit()}={period}"
            / f"_computed_from_{_compute_digest(*source_state)}"
        )

    @contextmanager
    def _changing(self) -> Iterator[None]:
        """Record the start of a write, and invalidate Spark's cached file listing on exit."""
        self._change_marker.touch()
        try:
            with releasing_shuffles(self.spark):
                yield
        finally:
            self.spark.catalog.refreshTable(self.name)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that uses Zstandard unless the session sets a codec. Small row groups keep files splittable."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    compression_options = (
        {}
        if codec
        else {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
    )
    return rows.write.options(**compression_options).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )


def _can_skip_shuffle(rows: DataFrame, periods: Collection[str]) -> bool:
    """Return whether avoiding a shuffle of ``rows`` is worth the extra output files."""
    return len(periods) <= _MAX_IN_PLACE_PERIODS and not is_broadcastable(rows)


def _list_period_partitions(parent: Location) -> dict[str, Location]:
    return {
        child.name.partition("=")[2]: child
        for child in parent.children()
        if child.name.startswith(_PERIOD_PREFIX)
    }


def _null_safe_filter_join(
    rows: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Run a null-safe semi or anti join. As in ``lookup``, joining on the hash lets Spark split a skewed key."""
    aliases = {name: f"_wanted_{i}" for i, name in enumerate(keys_df.columns)}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(
        keys_df.toDF(*aliases.values()),
        [F.xxhash64(*aliases) == F.xxhash64(*aliases.values()), *conditions],
        how,
    )


def _diff_rows(
    before_df: DataFrame, after_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the removed rows (only in ``before_df``) and the added rows (only in ``after_df``)."""
    candidates_df, unmatched_df = split_by_bloom_filter(after_df, before_df)
    signed_df = before_df.withColumn("_sign", F.lit(-1)).union(
        candidates_df.withColumn("_sign", F.lit(1))
    )
    changes_df = materialize(
        signed_df.groupBy(before_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    removed_df, added_df = (
        changes_df.filter(predicate).drop("_sign")
        for predicate in ("_sign < 0", "_sign > 0")
    )
    return removed_df, added_df.union(unmatched_df)


def _compute_digest(*parts: object) -> str:
    return sha256(repr(parts).encode()).hexdigest()[:32]
