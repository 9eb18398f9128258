"""Read and write the landing folder, which holds one JSON document per file or per line, at any depth.

Files are represented as rows of ``file_path`` (relative to the folder), ``modified_at`` and ``content``.
"""

import os
import posixpath
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.locations import UNLIMITED_FILE_AGE, Location
from pitlake.scratch import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Split a backlog into several micro-batches, so that a failure loses only one batch of work.
_STREAM_OPTIONS = {"maxFileAge": UNLIMITED_FILE_AGE, "maxFilesPerTrigger": 1_000_000}
# Hadoop's default local file system fails to open a file with a colon in its name: it cannot build the checksum path.
_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_FILES_PER_ARROW_BATCH = 256
_HIDDEN_SEGMENT_PATTERN = r"(?:\A|/)[_.]"
_LISTING_DEPTH = 2
_ENTRIES_PER_ARROW_BATCH = 10_000
_LOG_COLUMNS = "file_path string, size_bytes bigint, modified_at timestamp"
_ENTRIES_PER_LOG_FILE = 10_000
_BYTES_PER_TASK = 64 * 2**20
_OPEN_COST_BYTES = 4096

# Holds metadata about fetched files. The folder is hidden, so it is never ingested.
METADATA_FOLDER = "_pitlake"
_MANIFEST_PATH = f"{METADATA_FOLDER}/file_times"
_MANIFEST_COLUMNS = "file_path string, modified_at timestamp, landed_at timestamp"


def is_document_path(file_path: Column) -> Column:
    """Return whether a path ends in ``.json`` and has no hidden segment (one starting with ``_`` or a dot)."""
    return file_path.endswith(".json") & ~file_path.rlike(_HIDDEN_SEGMENT_PATTERN)


def base_name(file_path: Column) -> Column:
    return F.substring_index(file_path, "/", -1)


def read_landing(
    spark: SparkSession, root: str | Location, streaming: bool = False
) -> DataFrame:
    """Read the non-empty documents under ``root``, with their ``size_bytes``.

    Files are opened only if ``content`` is selected.
    """
    root = str(Location(spark, root).qualified())
    reader = spark.readStream.options(**_STREAM_OPTIONS) if streaming else spark.read
    files_df = reader.options(**_READ_OPTIONS).load(
        root, "binaryFile", _BINARY_FILE_COLUMNS, pathGlobFilter="*.json"
    )
    return files_df.selectExpr(
        f"substr(path, {len(root) + 2}) AS file_path",
        "modificationTime AS modified_at",
        "length AS size_bytes",
        "make_valid_utf8(string(content)) AS content",
    ).filter(is_document_path(F.col("file_path")) & (F.col("size_bytes") > 0))


def is_arrow_accessible(root: Location) -> bool:
    """Return whether Arrow can access the folder, as ``list_all_files`` and ``read_files`` require.

    Some file systems are accessible only through Hadoop.
    """
    try:
        file_system, folder = _resolve_file_system(str(root.qualified()))
        return file_system.get_file_info(folder).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def stream_new_files(root: Location, log_dir: Location) -> DataFrame:
    """Stream the path, size and modification time of each document currently under ``root``, exactly once.

    Spark's file source holds every path in a single JVM. Instead, this lists the folder on the executors and appends
    new paths to Parquet files under ``log_dir``, so the stream's checkpoint only has to track those log files.
    """
    spark = root.spark
    entries_dir = log_dir / "entries"
    staging_dir = log_dir.new_child("listing")
    entries_dir.make_folder()
    logged_df = spark.read.schema(_LOG_COLUMNS).parquet(
        str(entries_dir), recursiveFileLookup=True
    )
    documents_df = list_all_files(root).filter(
        is_document_path(F.col("file_path")) & (F.col("size_bytes") > 0)
    )
    new_files_df = documents_df.join(logged_df.hint("merge"), "file_path", "left_anti")
    entries_per_file = min(_ENTRIES_PER_LOG_FILE, _STREAM_OPTIONS["maxFilesPerTrigger"])
    new_files_df.write.option("maxRecordsPerFile", entries_per_file).parquet(
        str(staging_dir)
    )
    if spark.read.schema(_LOG_COLUMNS).parquet(str(staging_dir)).isEmpty():
        staging_dir.remove()
    else:
        staging_dir.move_to(entries_dir / staging_dir.name)
    options = {
        **_STREAM_OPTIONS,
        "maxFilesPerTrigger": _STREAM_OPTIONS["maxFilesPerTrigger"] // entries_per_file,
    }
    return (
        spark.readStream.schema(_LOG_COLUMNS)
        .options(**options)
        .parquet(str(entries_dir), recursiveFileLookup=True)
    )


def read_new_file_contents(batch_df: DataFrame, root: Location) -> DataFrame:
    """Add ``content`` to a micro-batch from ``stream_new_files``, skipping files deleted since the listing."""
    cost_bytes = batch_df.agg(
        F.zeroifnull(F.sum(F.col("size_bytes") + _OPEN_COST_BYTES))
    ).first()[0]
    num_partitions = max(
        root.spark.sparkContext.defaultParallelism, 1 + cost_bytes // _BYTES_PER_TASK
    )
    # Range partitioning would send the driver a sample of the paths that grows with the batch.
    partitioned_df = batch_df.repartition(
        num_partitions, "file_path"
    ).sortWithinPartitions("file_path")
    return read_files(partitioned_df, root, skip_missing=True)


def with_manifest_timestamps(files_df: DataFrame, root: str | Location) -> DataFrame:
    """Override ``modified_at`` with the latest manifest value for files that ``land_files`` wrote under ``root``."""
    manifest_dir = Location(files_df.sparkSession, root) / _MANIFEST_PATH
    if not manifest_dir.exists():
        return files_df
    manifest_df = files_df.sparkSession.read.schema(_MANIFEST_COLUMNS).parquet(
        str(manifest_dir)
    )
    latest_df = manifest_df.groupBy("file_path").agg(
        F.max_by("modified_at", "landed_at").alias("recorded")
    )
    joined_df = files_df.join(latest_df, "file_path", "left")
    return joined_df.withColumn(
        "modified_at", F.coalesce("recorded", "modified_at")
    ).drop("recorded")


def stream_lines(
    spark: SparkSession, root: str | Location, suffixes: Sequence[str] = (".json",)
) -> DataFrame:
    """Stream the lines of the files under ``root``, as input to ``add_line_numbers``. LF is the only line separator.

    Use this for bulk loads of historical data: a large file is split across tasks, unless its suffix indicates
    gzip compression.
    """
    root = str(Location(spark, root).qualified())
    reader = spark.readStream.options(**_STREAM_OPTIONS, **_READ_OPTIONS)
    lines_df = reader.text(
        root, lineSep="\n", pathGlobFilter=f"*{{{','.join(suffixes)}}}"
    )
    return lines_df.selectExpr(
        f"substr(url_decode(replace(_metadata.file_path, '+', '%2B')), {len(root) + 2}) AS file_path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS block_start",
        "make_valid_utf8(value) AS content",
    ).filter(~F.col("file_path").rlike(_HIDDEN_SEGMENT_PATTERN))


def add_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Return the non-blank lines of a micro-batch from ``stream_lines``, each with its 1-based ``line_number``.

    Each task numbers the lines of its own file block, offset by a first-pass line count of the preceding blocks.
    """
    lines_df = batch_df.withColumn("position", F.monotonically_increasing_id())
    blocks_df = lines_df.groupBy("file_path", "block_start").agg(
        F.max("position").alias("last"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets_df = materialize(
        blocks_df.select(
            "file_path",
            "block_start",
            (cumulative_lines - F.col("last")).alias("shift"),
        )
    )
    non_blank_df = lines_df.filter(F.col("content").rlike(r"[^ \t\r]")).join(
        offsets_df, ["file_path", "block_start"]
    )
    return non_blank_df.selectExpr(
        "file_path", "position + shift AS line_number", "modified_at", "content"
    )


def discover_files(spark: SparkSession, root: str | Location) -> DataFrame:
    """List the files under ``root`` that a load would read, with their lineage columns, without opening them."""
    return read_landing(spark, root).select(
        "file_path",
        base_name(F.col("file_path")).alias("source_file_name"),
        F.col("modified_at").alias("source_file_load_date"),
        "size_bytes",
    )


def list_all_files(root: Location) -> DataFrame:
    """List the ``file_path``, ``size_bytes`` and ``modified_at`` of every file under ``root``.

    Unlike Spark's own listing, this includes hidden and empty files. The folders of the upper levels are
    distributed across tasks.
    """
    root_uri = str(root.qualified())

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, folder = _resolve_file_system(root_uri)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for subfolder in batch.filter(batch["size_bytes"].is_null())[
                "file_path"
            ].to_pylist():
                entries = _entries(
                    file_system, f"{folder}/{subfolder}".rstrip("/"), recursive
                )
                while chunk := list(islice(entries, _ENTRIES_PER_ARROW_BATCH)):
                    paths, sizes, mtimes = map(list, zip(*chunk))
                    yield pa.record_batch(
                        [[path[len(folder) + 1 :] for path in paths], sizes, mtimes],
                        batch.schema,
                    )

    entries_df = root.spark.sql(
        "SELECT '' AS file_path, bigint(NULL) AS size_bytes, bigint(NULL) AS millis"
    )
    for level in range(_LISTING_DEPTH + 1):
        partitioned_df = (
            entries_df.repartition(
                root.spark.sparkContext.defaultParallelism, "file_path"
            )
            if level
            else entries_df
        )
        expand_level = partial(expand_folders, recursive=level == _LISTING_DEPTH)
        entries_df = partitioned_df.mapInArrow(
            expand_level, "file_path string, size_bytes bigint, millis bigint"
        )
    return entries_df.select(
        "file_path", "size_bytes", F.timestamp_millis("millis").alias("modified_at")
    )


def write_files(files_df: DataFrame, root: Location) -> None:
    """Write each row as a file under ``root`` from the executors, overwriting any file at the same path.

    Each file is written atomically, so tasks are safe to retry. Its modification time is set to ``modified_at``
    where the file system supports it.
    """
    _write_files_on_executors(files_df, root).write.format("noop").mode("append").save()


def land_files(files_df: DataFrame, root: Location) -> None:
    """Write files like ``write_files`` and record each ``modified_at`` in the manifest.

    The manifest is needed because most file systems set their own modification times.
    """
    manifest_df = _write_files_on_executors(files_df, root).withColumn(
        "landed_at", F.current_timestamp()
    )
    manifest_df.write.mode("append").parquet(str(root / _MANIFEST_PATH))


def read_files(
    paths_df: DataFrame, root: Location, skip_missing: bool = False
) -> DataFrame:
    """Add the ``content`` of each row's ``file_path``, without listing the folder."""
    root_uri = str(root.qualified())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = _resolve_file_system(root_uri)
        tables = (pa.Table.from_batches([batch]) for batch in batches)
        for batch in (
            chunk
            for table in tables
            for chunk in table.to_batches(_FILES_PER_ARROW_BATCH)
        ):
            contents = []
            for file_path in batch["file_path"].to_pylist():
                try:
                    with file_system.open_input_file(
                        _join_path(folder, file_path)
                    ) as file:
                        contents.append(file.read())
                except FileNotFoundError:
                    if not skip_missing:
                        raise
                    contents.append(None)
            content_array = pa.array(contents, pa.binary())
            yield batch.append_column("content", content_array).filter(
                content_array.is_valid()
            )

    content_df = paths_df.mapInArrow(
        read_partition, f"{paths_df.schema.toDDL()}, content binary"
    )
    return content_df.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def _write_files_on_executors(files_df: DataFrame, root: Location) -> DataFrame:
    root.make_folder()
    root_uri = str(root.qualified())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = _resolve_file_system(root_uri)
        for batch in batches:
            for file_path, mtime_micros, content in zip(*batch.to_pydict().values()):
                _write_file(
                    file_system, _join_path(folder, file_path), content, mtime_micros
                )
            yield batch.drop_columns("content")

    encoded_df = files_df.select(
        "file_path",
        F.unix_micros("modified_at").alias("micros"),
        F.col("content").cast("binary"),
    )
    written_df = encoded_df.mapInArrow(
        write_partition, "file_path string, micros bigint"
    )
    return written_df.select(
        "file_path", F.timestamp_micros("micros").alias("modified_at")
    )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _entries(
    file_system: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield ``(path, size, mtime_ms)`` per file and, unless ``recursive``, ``(path, None, None)`` per subfolder."""
    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(fs.FileSelector(folder, True, recursive)):
            if info.is_file:
                yield info.path, info.size, info.mtime_ns // 1_000_000
            elif not recursive:
                yield info.path, None, None
        return
    # Unlike Arrow, os.scandir does not load the whole folder listing into memory.
    with suppress(FileNotFoundError), os.scandir(folder) as dir_entries:
        for entry in dir_entries:
            path = entry.path.encode(errors="replace").decode()
            if entry.is_dir():
                yield from (
                    _entries(file_system, entry.path, True)
                    if recursive
                    else [(path, None, None)]
                )
            elif entry.is_file():
                with suppress(FileNotFoundError):
                    yield path, entry.stat().st_size, entry.stat().st_mtime_ns // 1_000_000


def _join_path(folder: str, file_path: str) -> str:
    if ".." in file_path.split("/"):
        raise ValueError(f"{file_path!r} leads out of the landing folder")
    return f"{folder}/{file_path}"


def _write_file(
    file_system: fs.FileSystem, path: str, content: bytes, mtime_micros: int
) -> None:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    if isinstance(file_system, fs.LocalFileSystem):
        os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
    file_system.move(temp_path, path)
