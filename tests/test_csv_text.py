"""Tests for lossless round trips in the staging CSV dialect and for parsing other writers' output."""

import csv
import io

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from portal_lake.functions.csv_text import csv_document, csv_header, parse_csv_records
from tests.helpers import evaluate_column_function

CELLS = st.text(',"\n\r\\ a\ufeff😀', max_size=5)
GRIDS = st.lists(st.lists(CELLS, min_size=1, max_size=3), min_size=1, max_size=4)


def parsed(text: Column) -> Column:
    return F.array_prepend(parse_csv_records(text), csv_header(text))


@given(grids=st.lists(GRIDS, min_size=20, max_size=20))
def test_csv_round_trip_is_lossless(spark, grids):
    documents = evaluate_column_function(
        spark, csv_document, grids, "array<array<string>>"
    )
    assert evaluate_column_function(spark, parsed, documents) == grids
    assert [
        list(csv.reader(io.StringIO(text, newline=""))) for text in documents
    ] == grids


@given(
    pieces=st.lists(
        st.lists(st.sampled_from([",", '"', "\n", "\r\n", "a", " "])),
        min_size=40,
        max_size=40,
    )
)
def test_parser_matches_python_csv_reader(spark, pieces):
    texts = ["head\n" + "".join(fragments) for fragments in pieces]
    expected = [
        [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for text in texts
    ]
    assert evaluate_column_function(spark, parsed, texts) == expected


def test_parses_csv_edge_cases(spark):
    cases = {
        '\ufeff"a\nb",c\r\n1,2': [["a\nb", "c"], ["1", "2"]],
        "\n\r\na\n\n\n1\n": [["a"], ["1"]],
        'a,b\n1,"never\nclosed,': [["a", "b"], ["1", "never\nclosed,"]],
        'a\n5" nail\n6" nail': [["a"], ['5" nail'], ['6" nail']],
        "a\nlone\rreturn\n#comment\nback\\": [
            ["a"],
            ["lone\rreturn"],
            ["#comment"],
            ["back\\"],
        ],
        'a\n""\n \n,': [["a"], [""], [" "], ["", ""]],
    }
    assert evaluate_column_function(spark, parsed, list(cases)) == list(cases.values())


def test_writes_nulls_as_empty_fields(spark):
    grid = [["a", "b"], [None, None], [None], []]
    assert evaluate_column_function(
        spark, csv_document, [grid], "array<array<string>>"
    ) == ['a,b\n,\n""\n""\n']


def test_very_long_fields_and_records_round_trip(spark):
    grid = [["a"], ['say "x",\n' * 100_000], ['"'] * 50_000]
    assert evaluate_column_function(
        spark, lambda rows: parsed(csv_document(rows)), [grid], "array<array<string>>"
    ) == [grid]
