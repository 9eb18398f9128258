"""Fitting rows to a declared schema."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast the columns of ``df`` to fit ``schema``, matching names case-insensitively.

    Missing, extra and duplicate columns raise ``ValueError``, whereas ``DataFrame.to`` would fill or drop them.
    """
    expected_names = {name.lower(): name for name in schema.fieldNames()}
    column_counts = Counter(name.lower() for name in df.columns)
    missing_cols = [
        name
        for lower_name, name in expected_names.items()
        if lower_name not in column_counts
    ]
    extra_cols = [
        lower_name
        for lower_name, count in column_counts.items()
        if lower_name not in expected_names or count > 1
    ]
    if missing_cols or extra_cols:
        raise ValueError(
            f"rows do not match the declared schema: missing {missing_cols}, extra {extra_cols}"
        )
    return df.toDF(*(expected_names[name.lower()] for name in df.columns)).to(schema)
