"""Fallback parser for valid JSON arrays that Spark's parser rejects.

Spark limits nesting depth, number and string length, and total size, and rejects objects with duplicate keys.
This parser tracks structure with only a stack of open brackets, so it has no such limits.
"""

import json
import re
import sys
from collections.abc import Collection

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RFC 8259 tokens. Any other non-whitespace character also matches, and is rejected by the grammar below.
_TOKEN_PATTERN = re.compile(
    r'(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<literal>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[^ \t\n\r]"
)
_VALUE_START_TOKENS = {"string", "literal", "[", "{"}
_ALLOWED_NEXT_TOKENS = {
    "start": {"["},
    "[": {*_VALUE_START_TOKENS, "]"},
    "value in [": {",", "]"},
    ", in [": _VALUE_START_TOKENS,
    "{": {"string", "}"},
    "name": {":"},
    ":": _VALUE_START_TOKENS,
    "value in {": {",", "}"},
    ", in {": {"string"},
    "end": set(),
}
# Matches booleans, and integers or digit strings of up to 19 digits, the maximum length of a 64-bit integer.
_BOOL_OR_INT_PATTERN = re.compile(r'true|false|-?[0-9]{1,19}|"[0-9]{1,19}"')


def extract_element_fields(json_str: str, fields: Collection[str]) -> list[str] | None:
    """Return a JSON object per array element with its boolean and integer `fields`, or None if not a valid array.

    If an object has duplicate keys, the last value is used.
    """
    bracket_stack, elements, state, name = [], [], "start", None
    for token in _TOKEN_PATTERN.finditer(json_str):
        token_type = token.lastgroup or token[0]
        if token_type not in _ALLOWED_NEXT_TOKENS[state]:
            return None
        if token_type == "string" and state in ("{", ", in {"):
            state, name = "name", json.loads(token[0])
            continue
        if token_type in _VALUE_START_TOKENS and len(bracket_stack) == 1:
            elements.append({})
        elif state == ":" and len(bracket_stack) == 2 and name in fields:
            elements[-1][name] = _null_if_unsupported(token[0])
        if token_type in ("[", "{"):
            bracket_stack.append(token_type)
        elif token_type in ("]", "}"):
            bracket_stack.pop()
        state = _next_state(token_type, bracket_stack)
    if state != "end":
        return None
    return [
        "{" + ",".join(f'"{name}":{value}' for name, value in element.items()) + "}"
        for element in elements
    ]


def _next_state(token_type: str, bracket_stack: list[str]) -> str:
    if token_type in ("[", "{", ":"):
        return token_type
    return (
        f"{',' if token_type == ',' else 'value'} in {bracket_stack[-1]}"
        if bracket_stack
        else "end"
    )


def _null_if_unsupported(value: str) -> str:
    if value.startswith('"'):
        value = json.dumps(re.sub("^0+(?=[0-9])", "", json.loads(value)))
    return value if _BOOL_OR_INT_PATTERN.fullmatch(value) else "null"
