"""Tests that only complete, valid JSON is accepted. The malformed inputs are synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st

from portal_lake.functions.json_text import json_members, json_object, json_objects
from tests.helpers import evaluate_column_function

TEXTS = st.text('ab"\\\n é{}[],:', max_size=4)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | TEXTS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(TEXTS, children, max_size=2),
    max_leaves=4,
)


def to_cell_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@given(
    records=st.lists(
        st.dictionaries(TEXTS, JSON_VALUES, max_size=4), min_size=15, max_size=15
    )
)
def test_parsed_cells_match_python_json(spark, records):
    cells = evaluate_column_function(
        spark, json_object, [json.dumps(record, indent=2) for record in records]
    )
    assert cells == [
        [(key, to_cell_text(value)) for key, value in record.items()]
        for record in records
    ]


def test_json_object_returns_null_unless_input_is_single_valid_object(spark):
    texts = [
        None,
        "",
        "null",
        "1",
        "[]",
        "[{}]",
        '{"a":',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a':1}",
        '{"a":NaN}',
    ]
    assert evaluate_column_function(spark, json_object, texts) == [None] * len(texts)


def test_json_objects_returns_null_unless_input_is_single_valid_object_array(spark):
    texts = [
        None,
        "",
        "{}",
        "[1]",
        "[null]",
        "[{},[]]",
        "[{}",
        "[{},]",
        "[{}] x",
        "[],[]",
    ]
    assert evaluate_column_function(spark, json_objects, texts) == [None] * len(texts)


def test_preserves_numeric_literals_at_any_depth(spark):
    numbers = [
        "0.0005",
        "12345678901234567.89",
        "1e400",
        "1.50",
        "-0",
        "-2E+3",
        "0",
        "10",
    ]
    texts = [
        f'{{"a": {n} , "s": "\\": {n},", "p": {{"at": [{n}, 7, {n}]}}}}'
        for n in numbers
    ]
    expected = [
        [("a", n), ("s", f'": {n},'), ("p", f'{{"at":[{n},7,{n}]}}')] for n in numbers
    ]
    assert evaluate_column_function(spark, json_object, texts) == expected
    assert evaluate_column_function(spark, json_objects, [f"[{','.join(texts)}]"]) == [
        expected
    ]


def test_json_object_returns_null_for_malformed_numbers(spark):
    texts = [
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":1e}',
        '{"a":+1.5}',
        '{"a":1.5.5}',
        "{1.5:1}",
        '{"a":1.5 2.5}',
    ]
    assert evaluate_column_function(spark, json_object, texts) == [None] * len(texts)


def test_duplicate_key_keeps_last_value(spark):
    [records] = evaluate_column_function(
        spark, json_objects, ['[{"a":1,"b":2,"a":null}, {}]']
    )
    assert list(map(dict, records)) == [{"b": "2", "a": None}, {}]


def test_json_members_distinguishes_strings_from_other_types(spark):
    [members] = evaluate_column_function(
        spark,
        json_members,
        ['{"n":1,"s":"1","t":"[1]","l":[1,2],"o":{"k":1,"k":2},"b":true}'],
    )
    assert [tuple(member.values()) for member in members] == [
        ("n", "number", None, 1.0, None),
        ("s", "string", "1", None, None),
        ("t", "string", "[1]", None, None),
        ("l", "array", None, None, 2),
        ("o", "object", None, None, 1),
        ("b", "boolean", "true", None, None),
    ]
