"""Schema profiling for JSON documents: which value types occur at which paths."""

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.json_text import is_integer, key_step, get_json_type, parse

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PATH_STATS_SCHEMA = (
    "path_pattern string, value_kind string, occurrences bigint, file_count bigint"
)
# Path length grows with nesting depth, so keep the output batches small.
_ROWS_PER_BATCH = 256


def profile_json_paths(documents: DataFrame, column: str) -> DataFrame:
    """Count values and documents per JSON path and value type, using ``[*]`` for array elements.

    Only documents that are a single JSON object without duplicate keys are counted. Traversal runs in Python
    because documents can nest to any depth and Spark's variant type does not preserve number formatting.
    Each batch is pre-aggregated before it is returned to the JVM.
    """
    counts = (
        documents.select(column)
        .dropna()
        .mapInArrow(_count_paths_in_batches, _PATH_STATS_SCHEMA)
    )
    return counts.groupBy("path_pattern", "value_kind").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("file_count").alias("file_count"),
    )


def iter_paths_and_types(
    text: str, format_key: Callable[[str], str] = key_step
) -> Iterator[tuple[str, str]]:
    """Yield the path pattern and type of every value below the root, if ``text`` is a valid JSON object."""
    try:
        document = parse(text)
    except ValueError:
        return
    stack = [("$", document)] if isinstance(document, dict) else []
    while stack:
        parent_path, container = stack.pop()
        is_object = isinstance(container, dict)
        for key, value in container.items() if is_object else enumerate(container):
            path = parent_path + (format_key(key) if is_object else "[*]")
            value_type = get_json_type(value)
            if value_type == "number":
                value_type = "integer" if is_integer(value) else "decimal"
            elif value_type in ("object", "array"):
                stack.append((path, value))
            yield path, value_type


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, file_counts, format_key = Counter(), Counter(), cache(key_step)
        for text in batch.column(0):
            path_types = list(iter_paths_and_types(text.as_py(), format_key))
            occurrences.update(path_types)
            file_counts.update(set(path_types))
        rows = (
            {
                "path_pattern": path,
                "value_kind": value_type,
                "occurrences": count,
                "file_count": file_counts[path, value_type],
            }
            for (path, value_type), count in occurrences.items()
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)
