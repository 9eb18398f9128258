"""Parse and serialize JSON on executors, with no depth or length limit and with number literals preserved."""

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMPLE_KEY_PATTERN = "[A-Za-z0-9_]+"

_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*([\[\]{}:,]?)")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}


def parse(text: str, repeated_keys: bool = False) -> object:
    """Parse exactly one JSON value, keeping number literals as bytes. Raise ``ValueError`` on any other input."""
    decoder = json.JSONDecoder(
        object_pairs_hook=dict if repeated_keys else _build_unique_key_dict,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_raise_invalid_json,
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return parse_iteratively(text, decoder)


def parse_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Parse like ``decoder``, but with an explicit stack to avoid the recursion limit. ``decoder`` reads only scalars."""
    stack: list[tuple[str, list]] = []
    position, value, has_value = 0, None, False
    while True:
        match = _DELIMITER_PATTERN.match(text, position)
        delimiter, position = match[1], match.end()
        closing_bracket, items = stack[-1] if stack else (None, [])
        is_key = closing_bracket == "}" and len(items) % 2 == 0
        if has_value and not stack and not delimiter and position == len(text):
            return value
        if not has_value and not delimiter:
            (value, position), has_value = decoder.raw_decode(text, position), True
        elif not has_value and delimiter in _CLOSING_BRACKETS:
            stack.append((_CLOSING_BRACKETS[delimiter], []))
        elif (
            has_value
            and stack
            and (
                delimiter == ":" and isinstance(value, str)
                if is_key
                else delimiter == ","
            )
        ):
            items.append(value)
            has_value = False
        elif delimiter == closing_bracket and (not is_key if has_value else not items):
            items += [value] * has_value
            value = (
                decoder.object_pairs_hook(list(zip(items[::2], items[1::2])))
                if closing_bracket == "}"
                else items
            )
            has_value = True
            stack.pop()
        else:
            _raise_invalid_json(f"the text at {position}")


def serialize(value: object) -> str:
    """Serialize a parsed value as compact JSON."""
    parts, stack = [], [iter([("", value)])]
    while stack:
        for prefix, *item in stack[-1]:
            parts.append(prefix)
            if item and isinstance(item[0], (dict, list)):
                stack.append(_iter_container_parts(item[0]))
                break
            parts += map(_serialize_scalar, item)
        else:
            stack.pop()
    return replace_lone_surrogates("".join(parts))


def get_json_type(value: object) -> str:
    return _JSON_TYPE_NAMES[type(value)]


def is_integer(value: object) -> bool:
    """Check whether a parsed value is a number literal with no fraction or exponent."""
    return isinstance(value, bytes) and value.lstrip(b"-").isdigit()


def key_step(key: str) -> str:
    """Format a key as a JSON path segment: ``.key``, or ``["key"]`` if it contains non-word characters."""
    if re.fullmatch(SIMPLE_KEY_PATTERN, key):
        return f".{key}"
    return '["' + re.sub(r'["\\]', r"\\\g<0>", replace_lone_surrogates(key)) + '"]'


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON allows them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _iter_container_parts(container: dict | list) -> Iterator[tuple]:
    """Yield ``(prefix, value)`` for each member of the container, and ``(bracket,)`` at the start and end."""
    is_object = isinstance(container, dict)
    yield ("{" if is_object else "[",)
    for index, member in enumerate(container):
        comma = "," if index else ""
        yield (
            (f"{comma}{_serialize_scalar(member)}:", container[member])
            if is_object
            else (comma, member)
        )
    yield ("}" if is_object else "]",)


def _serialize_scalar(value: object) -> str:
    return (
        value.decode()
        if isinstance(value, bytes)
        else json.dumps(value, ensure_ascii=False)
    )


def _build_unique_key_dict(pairs: list[tuple]) -> dict:
    members = dict(pairs)
    return (
        members if len(members) == len(pairs) else _raise_invalid_json("a repeated key")
    )


def _raise_invalid_json(description: str) -> None:
    raise ValueError(f"{description} is not allowed in JSON")
