"""Executor-side JSON helpers that work around two limitations of Spark's parsers.

Spark rejects a whole document if any part is too large or deeply nested, and it reformats numbers.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence

WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
STRUCTURAL_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]')

# Number of nesting levels to decode at a time.
NESTING_STEP = 200

# Type tags, stored as the first character of an encoded field value.
SCALAR, FLAG, NESTED = "s", "f", "n"

Element = tuple[str, list[bytes | None] | None]


def split_array(text: str, field_names: Sequence[str]) -> list[Element] | None:
    """Return each array element's raw text and, for objects, the requested fields with type tags.

    Return None unless the text is exactly one complete JSON array. Numbers keep their original
    formatting, and duplicate keys resolve to the last value.
    """
    return _try_decode(
        text, lambda json_text: list(_iter_elements(json_text, text, field_names))
    )


def prune_json(text: str | None, max_depth: int = 3, longest: int = 1000) -> str | None:
    """Deduplicate keys, limit nesting and truncate long strings. Return None for invalid JSON."""

    def prune(value: object, depth_left: int) -> object:
        if isinstance(value, dict):
            return {
                key: prune(child, depth_left - 1)
                for key, child in value.items()
                if depth_left
            }
        if isinstance(value, list):
            return [prune(child, depth_left - 1) for child in value if depth_left]
        return value[:longest] if isinstance(value, str) else value

    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    return _try_decode(
        text or "",
        lambda json_text: json.dumps(prune(decoder.decode(json_text), max_depth)),
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_RAW_NUMBER_DECODER = json.JSONDecoder(
    parse_float=str, parse_int=str, parse_constant=_reject_constant
)


def _try_decode[Result](text: str, decode: Callable[[str], Result]) -> Result | None:
    try:
        try:
            return decode(text)
        except RecursionError:
            return decode(_strip_deep_nesting(text))
    except ValueError:
        return None


def _iter_elements(
    text: str, original_text: str, field_names: Sequence[str]
) -> Iterator[Element]:
    def skip_whitespace(offset: int) -> int:
        return WHITESPACE_PATTERN.match(text, offset).end()

    pos, separator = skip_whitespace(0), "["
    if text.startswith("[", pos) and text.startswith("]", skip_whitespace(pos + 1)):
        pos, separator = skip_whitespace(pos + 1), ","
    while text.startswith(separator, pos):
        value, end = _RAW_NUMBER_DECODER.raw_decode(
            text, start := skip_whitespace(pos + 1)
        )
        fields = (
            [_encode_tagged_value(value.get(name)) for name in field_names]
            if isinstance(value, dict)
            else None
        )
        yield original_text[start:end], fields
        pos, separator = skip_whitespace(end), ","
    if (
        separator == "["
        or not text.startswith("]", pos)
        or skip_whitespace(pos + 1) < len(text)
    ):
        raise ValueError("Not exactly one array")


def _encode_tagged_value(value: object) -> bytes | None:
    if value is None:
        return None
    if isinstance(value, str):
        return (SCALAR + value).encode(errors="replace")
    return (FLAG + str(value).lower() if isinstance(value, bool) else NESTED).encode()


def _strip_deep_nesting(text: str) -> str:
    """Validate deeply nested values, innermost first, and replace each with a space-padded zero."""
    chars, bracket_stack = list(text), []
    for token in STRUCTURAL_TOKEN_PATTERN.finditer(text):
        if token[0] in ("[", "{"):
            bracket_stack.append(token.start())
        elif token[0] in ("]", "}") and bracket_stack:
            span = slice(bracket_stack.pop(), token.end())
            if bracket_stack and len(bracket_stack) % NESTING_STEP == 0:
                _RAW_NUMBER_DECODER.decode("".join(chars[span]))
                chars[span] = "0".ljust(span.stop - span.start)
    if bracket_stack:
        raise ValueError("A bracket is never closed")
    return "".join(chars)
