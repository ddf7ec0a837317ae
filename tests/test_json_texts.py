"""Check JSON array splitting against a full parse. The malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from formcurve.functions.json_texts import prune_json, split_array
from tests.plain_loads import parse_strict_json

FRAGMENTS = [
    "[",
    "]",
    "]",
    ",",
    " ",
    "\n",
    "1",
    "null",
    "NaN",
    '"a,]"',
    '{"id": 1}',
    "{",
    "[]",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.sampled_from(["[", " [", ""]), st.lists(st.sampled_from(FRAGMENTS), max_size=6)
)
def test_split_array_succeeds_iff_input_is_single_json_array(prefix, fragments):
    text = prefix + "".join(fragments)
    document = parse_strict_json(text)
    elements = split_array(text, ["id"])
    parsed = elements and [json.loads(element) for element, _ in elements]
    assert parsed == (document if isinstance(document, list) else None)


def test_split_array_tags_field_types_and_preserves_number_text():
    text = '[{"a": 1.50, "b": "true", "c": true, "d": [], "e": null}]'
    ((_, fields),) = split_array(text, "abcdef")
    assert fields == [b"s1.50", b"strue", b"ftrue", b"n", None, None]


def test_prune_json_keeps_last_duplicate_key_and_limits_depth():
    assert json.loads(prune_json('{"a": 1, "a": [[[2]], "xyz"]}', longest=2)) == {
        "a": [[[]], "xy"]
    }
    assert prune_json("{} trailing") is prune_json(None) is None
