"""Parse JSON documents against a schema and report schema mismatches.

A document conforms if it is a single object with no duplicate keys, every key is in the schema (case-sensitive)
and every value is null or matches its field's type. String fields accept any value, as its JSON text.

A regex generated from the schema provides a fast path that keeps clearly conforming documents in the JVM.
Spark's parsers drop unknown keys, reformat numbers and fail on very deep or long values, so all other
documents fall back to a small Python UDF without those limitations.
"""

import re
import sys
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from pitlake.functions.json_text import (
    SIMPLE_KEY_PATTERN,
    is_integer,
    key_step,
    get_json_type,
    parse,
    serialize,
    replace_lone_surrogates,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per field type, the JSON literals that are guaranteed to conform and that Spark parses losslessly.
_SCALAR_PATTERNS = {
    StringType(): r'"[^"\\]*(?:\\.[^"\\]*)*+"|\d{1,18}+|true|false',
    LongType(): r"-?\d{1,18}+",
    DoubleType(): r"-?\d{1,18}+(?:\.\d{1,18}+)?+",
    BooleanType(): "true|false",
}
_MISMATCH_TYPE = pa.struct(
    dict.fromkeys(
        ["json_path", "path_pattern", "reason", "value_kind", "rescued_value"],
        pa.string(),
    )
)


def is_valid_json(column: str) -> Column:
    """Check whether the text is exactly one JSON value of any type. Duplicate keys are allowed."""
    # Spark's parser ignores trailing content, so append the text's hash and check that it parses as the second element.
    text = F.col(column)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    sentinel = F.xxhash64(text).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        strict_options,
    )
    return F.coalesce(
        F.arrow_udf(_is_valid_json_batch, "boolean")(
            _null_if_resolved(F.get(parsed, 1) == sentinel, text)
        ),
        F.lit(True),
    )


def extract_json_text(column: str, *keys: str) -> Column:
    """Extract the value at the path ``keys`` from any JSON text, formatted as for a string field; null if missing."""

    def extract_value(text: str) -> str | None:
        value = _try_parse(text, repeated_keys=True)
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        return None if value is None else _to_text(value)

    def extract_batch(jvm_values: pa.Array, texts: pa.Array) -> pa.Array:
        fallback_values = [
            extract_value(text.as_py()) if text.is_valid else None for text in texts
        ]
        return pc.coalesce(jvm_values, pa.array(fallback_values, jvm_values.type))

    # Only values that are missing, null or may contain a number need the Python fallback.
    jvm_value = F.get_json_object(column, "$" + "".join(map(key_step, keys)))
    is_resolved = jvm_value.rlike(r"\A[^-\d\[{]") & (jvm_value != "null")
    return F.arrow_udf(extract_batch, "string")(
        F.when(is_resolved, jvm_value), _null_if_resolved(is_resolved, F.col(column))
    )


def parse_document(
    column: str, schema: StructType, read_schema: StructType | None = None
) -> tuple[Column, Column]:
    """Return the parsed document and its schema mismatches. ``read_schema`` optionally selects a subset of the schema.

    Each mismatched value is null in the document and has a mismatch entry with ``json_path``;
    ``path_pattern``, the path with ``[*]`` for indexes; ``reason``, either ``unknown_key`` or ``wrong_kind``;
    ``value_kind``; and ``rescued_value`` as JSON. Numbers keep their original formatting there and in string fields.
    Text that is not a single object with unique keys yields a null document and one ``malformed`` entry
    containing the full text.
    """
    text = F.col(column)
    read_schema = read_schema or schema
    is_fast_path = (
        text.rlike(rf"\A\s*(?=\{{){_build_value_pattern(schema)}[ \t\r\n]*\z")
        & F.try_parse_json(text).isNotNull()
    )
    result_type = pa.struct(
        {"document": to_arrow_type(read_schema), "misfits": pa.list_(_MISMATCH_TYPE)}
    )
    validate = partial(_validate_document, shape=_compile_schema(schema))

    def validate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [validate(text.as_py()) if text.is_valid else {} for text in texts],
            result_type,
        )

    validated = F.arrow_udf(validate_batch, from_arrow_type(result_type))(
        _null_if_resolved(is_fast_path, text)
    )
    document = F.when(
        validated["misfits"].isNull(), F.from_json(text, read_schema)
    ).otherwise(validated["document"])
    return document, F.coalesce(validated["misfits"], F.array())


def find_schema_mismatches(column: str, schema: StructType) -> Column:
    """Return the mismatch array from ``parse_document``, which is empty if the text conforms to ``schema``."""
    return parse_document(column, schema, StructType(schema.fields[:1]))[1]


def parse_conforming_document(
    column: str, schema: StructType, read_schema: StructType | None = None
) -> Column:
    """Return a generator expression that emits the parsed document, or drops the row if it does not match ``schema``.

    Unlike a filter, a generator is not pushed down below the shuffle that distributes the parsing
    across the cluster.
    """
    document, mismatches = parse_document(column, schema, read_schema)
    return F.explode(F.when(F.size(mismatches) == 0, F.array(document)))


def rescued_data(mismatches_col: str) -> Column:
    """Convert a mismatch column to a JSON object mapping path to value; null if there are no mismatches."""
    value_sql = f"IF(m.reason = 'malformed', {_json_quote_sql('m.rescued_value')}, m.rescued_value)"
    members_sql = f"transform(`{mismatches_col}`, m -> {_json_quote_sql('m.json_path')} || ':' || {value_sql})"
    return F.expr(
        f"IF(size(`{mismatches_col}`) > 0, '{{' || array_join({members_sql}, ',') || '}}', NULL)"
    )


def _json_quote_sql(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"


def _null_if_resolved(is_resolved: Column, text: Column) -> Column:
    """Build the Python UDF input, which is null for rows already resolved in the JVM."""
    return F.when(is_resolved, None).otherwise(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def _build_value_pattern(data_type: DataType) -> str:
    """Build a regex for values that conform to ``data_type``, assuming the text is valid JSON."""
    if isinstance(data_type, StructType):
        member_patterns = (
            rf"{field.name}\"\s*:\s*(?:{_build_value_pattern(field.dataType)}|null)"
            for field in data_type
            if re.fullmatch(SIMPLE_KEY_PATTERN, field.name)
        )
        return _build_container_pattern(
            r"\{", '"(?:' + "|".join(member_patterns) + ")", r"\}"
        )
    if isinstance(data_type, ArrayType):
        return _build_container_pattern(
            r"\[", f"{_build_value_pattern(data_type.elementType)}|null", r"\]"
        )
    if data_type not in _SCALAR_PATTERNS:
        raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
    return _SCALAR_PATTERNS[data_type]


def _build_container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"{opening}\s*(?:(?>{item})\s*(?:,\s*|(?={closing})))*+{closing}"


def _is_valid_json_batch(texts: pa.Array) -> pa.Array:
    def can_parse(text: str) -> bool:
        try:
            parse(text, repeated_keys=True)
        except ValueError:
            return False
        return True

    return pa.array(
        [can_parse(text.as_py()) if text.is_valid else None for text in texts],
        pa.bool_(),
    )


def _try_parse(text: str, repeated_keys: bool = False) -> object:
    try:
        return parse(text, repeated_keys)
    except ValueError:
        return None


def _to_text(value: object) -> str:
    return (
        replace_lone_surrogates(value) if isinstance(value, str) else serialize(value)
    )


def _compile_schema(data_type: DataType) -> dict | list | type:
    """Convert a Spark type to plain Python for fast per-value lookups, pairing each field with its JSON path segment."""
    if isinstance(data_type, StructType):
        return {
            field.name: (_compile_schema(field.dataType), key_step(field.name))
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_compile_schema(data_type.elementType)]
    return {
        StringType(): str,
        LongType(): int,
        DoubleType(): float,
        BooleanType(): bool,
    }[data_type]


def _validate_document(text: str, shape: dict) -> dict:
    mismatches = []

    def convert_value(
        value: object, expected: dict | list | type | None, path: str, pattern: str
    ) -> object:
        if expected is None:
            mismatches.append(
                (path, pattern, "unknown_key", get_json_type(value), serialize(value))
            )
        elif value is None or (expected is bool and isinstance(value, bool)):
            return value
        elif expected is str:
            return _to_text(value)
        elif (
            expected is int
            and is_integer(value)
            and len(value) <= 20
            and -(2**63) <= int(value) < 2**63
        ):
            return int(value)
        elif expected is float and get_json_type(value) == "number":
            return float(value)
        elif isinstance(expected, list) and isinstance(value, list):
            return [
                convert_value(item, expected[0], f"{path}[{i}]", f"{pattern}[*]")
                for i, item in enumerate(value)
            ]
        elif isinstance(expected, dict) and isinstance(value, dict):
            members = {}
            for key, member in value.items():
                field_type, segment = expected.get(key) or (None, key_step(key))
                members[key] = convert_value(
                    member, field_type, path + segment, pattern + segment
                )
            return members
        else:
            mismatches.append(
                (path, pattern, "wrong_kind", get_json_type(value), serialize(value))
            )
        return None

    root = _try_parse(text)
    if not isinstance(root, dict):
        return {"misfits": [("$", "$", "malformed", "text", text)]}
    return {"document": convert_value(root, shape, "$", "$"), "misfits": mismatches}
