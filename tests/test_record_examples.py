"""Example-based tests for the page, staging and record plans. The malformed inputs are synthetic."""

import json
from datetime import datetime

from portal_lake.plans import downloads, publishing, records, stage
from tests.helpers import descriptor, make_api_page_row, collect_sorted_rows


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month)


def make_dataset(name: str, **fields: str) -> dict:
    return {"dataset_id": name, "portal": "p", "raw_json": descriptor(name, fields)}


def staged(*csv_contents: str) -> list[tuple]:
    return [
        (f"stage/d/{index}.csv", day(1), text.encode())
        for index, text in enumerate(csv_contents)
    ]


def make_duplicated_records(*payloads: dict | str) -> list[tuple]:
    """Build records for a single dataset, repeating each one to simulate duplicate delivery."""
    json_records = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return [
        (row_id, "p", "d", day(10), record_json)
        for row_id, record_json in enumerate(json_records)
    ] * 2


def make_descriptor_fetches(**fields: str) -> list[tuple]:
    return [(1, "p", "d", day(1), descriptor("d", fields))]


def collect_without_dataset_key(df) -> list[tuple]:
    return collect_sorted_rows(df.drop("portal", "dataset_id"))


CHANGES = [
    (
        change_id,
        "p",
        "d",
        row_id,
        record_json is None,
        day(change_day),
        day(31),
        record_json,
    )
    for change_id, (row_id, change_day, record_json) in enumerate(
        [(0, 5, "older"), (0, 12, None), (0, 20, "back"), (1, 10, "tied")]
    )
]


def test_table_scan_returns_each_value_in_its_typed_column(spark, tables):
    dataset = make_dataset(
        "d",
        n="bigint",
        x="double",
        t="timestamp_ntz",
        f="boolean",
        s="string",
        absent="string",
    )
    files = staged("n,x,t,f,s\n9007199254740993,NA,2024-03-10T02:30:00.25,0,NA\n")
    assert collect_without_dataset_key(
        publishing.table_scan(spark, tables(datasets=[dataset], stage_files=files))
    ) == [
        ("absent", "string", None, None, None, None, None),
        ("f", "boolean", None, None, None, False, None),
        ("n", "bigint", 2**53 + 1, None, None, None, None),
        ("s", "string", None, None, None, None, "NA"),
        (
            "t",
            "timestamp_ntz",
            None,
            None,
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
            None,
            None,
        ),
        ("x", "double", None, None, None, None, None),
    ]


def test_failed_short_and_malformed_pages_produce_download_gaps(spark, tables):
    responses = [
        make_api_page_row(1, "d", 0, None, status=500),
        make_api_page_row(2, "d", 0, None, status=None),
        make_api_page_row(3, "d", 2, "[{},{},{}]"),
        make_api_page_row(4, "d", 3, [["a"], ["1"]]),
        make_api_page_row(5, "d", 6, "[{},{}]"),
        make_api_page_row(6, "d", 6, "[{"),
        make_api_page_row(7, "d", 9, "[]"),
    ]
    assert collect_without_dataset_key(
        downloads.download_gaps(spark, tables(api_pages=responses * 2))
    ) == [(0, 2, 2), (5, 4, 2)]


def test_staleness_compares_downloaded_and_source_rows_by_offset(spark, tables):
    source_records = [
        '{"a":"0"}',
        '{"b":"","a":1.50,"undeclared":1}',
        '{"a":"edited"}',
        '{"a":',
    ]
    data_dir = tables(
        datasets=[
            make_dataset("d", a="double", b="string"),
            make_dataset("empty", a="string"),
        ],
        served_rows=[
            (10 * offset, "d", record_json)
            for offset, record_json in enumerate(source_records)
        ],
        api_pages=[
            make_api_page_row(1, "d", 1, [["a"], ["1.50"], ["2"], ["3"], ["4"]])
        ],
    )
    assert collect_sorted_rows(downloads.download_staleness(spark, data_dir)) == [
        ("d", 1, 2, 1, 1),
        ("empty", 0, 0, 0, 0),
    ]


def test_json_cells_preserve_numeric_literals(spark, tables):
    data_dir = tables(
        api_pages=[
            make_api_page_row(
                1, "d", 0, '[{"a":0.0005,"b":{"at":[1e400, 12345678901234567.89]}}]'
            )
        ]
    )
    cells = collect_sorted_rows(
        downloads.json_page_rows(spark, data_dir), "field_name", "cell_value"
    )
    assert cells == [("a", "0.0005"), ("b", '{"at":[1e400,12345678901234567.89]}')]


def test_duplicate_detection_ignores_field_order_format_and_empty_rows(spark, tables):
    responses = [
        make_api_page_row(
            1, "d", 0, '[{"a":"1","b":"2","c":null},{},{"a":"1 ","b":"2"}]'
        ),
        make_api_page_row(
            2, "d", 3, [["b", "a", "c"], ["", "", ""], ["2", "1", ""], ["2", "1"]]
        ),
        make_api_page_row(3, "other", 0, '[{"a":"1","b":"2"}]'),
    ]
    duplicates_df = downloads.repeated_page_rows(spark, tables(api_pages=responses))
    assert collect_sorted_rows(duplicates_df) == [
        ("d", 3, 2, 0, 1, 3),
        ("d", 3, 3, 0, 1, 3),
    ]


def test_column_is_joinable_with_ten_distinct_values_and_80_percent_containment(
    spark, tables
):
    values_by_dataset = {
        "a": range(10),
        "b": range(2, 22),
        "few": range(2, 9),
        "typed": range(10),
    }
    data_dir = tables(
        datasets=[
            make_dataset(name, code="bigint" if name == "typed" else "string")
            for name in values_by_dataset
        ],
        api_pages=[
            make_api_page_row(
                index, name, 0, [["code"], *([str(value)] for value in values)]
            )
            for index, (name, values) in enumerate(values_by_dataset.items())
        ],
    )
    assert collect_sorted_rows(downloads.joinable_columns(spark, data_dir)) == [
        ("a", "code", "b", "code", 10, 20, 8, 0.8)
    ]


def test_refresh_diff_counts_duplicates_and_treats_missing_cells_as_empty(
    spark, tables
):
    data_dir = tables(
        datasets=[
            make_dataset("d", a="bigint", b="string"),
            make_dataset("empty", a="string"),
        ],
        stage_files=staged("b,a\n,1\n,1\nx,2\nragged\n"),
        api_pages=[
            make_api_page_row(1, "d", 0, '[{"a":"1"},{"a":"02","b":"x"},{},{}]')
        ],
    )
    assert collect_sorted_rows(stage.refresh_diff(spark, data_dir)) == [
        ("d", 3, 4, 1, 2, 3),
        ("empty", 0, 0, 0, 0, 0),
    ]


def test_header_drift_compares_column_names_and_ignores_formatting(spark, tables):
    files = staged(
        "a,b,c\n", '\N{BYTE ORDER MARK}"a","b","c"\r\n', "c,x,a,x\n", "unknown\n"
    )
    data_dir = tables(
        datasets=[make_dataset("d", a="string", b="string", c="string")],
        stage_files=files,
    )
    assert collect_without_dataset_key(stage.stage_header_drift(spark, data_dir)) == [
        ("stage/d/0.csv", ["a", "b", "c"], 2, [], [], False),
        ("stage/d/2.csv", ["c", "x", "a", "x"], 1, ["b"], ["x"], True),
    ]


def test_orphan_stage_is_marked_for_deletion_when_idle_over_30_days(spark, tables):
    files = [
        ("stage/listed/a.csv", datetime(2020, 1, 1), b"1"),
        ("stage/idle/deep/a.csv", datetime(2024, 2, 29, 23, 59), b"12"),
        ("stage/idle/empty", datetime(2024, 1, 1), b""),
        ("stage/border/a.csv", day(1), b"123"),
        ("elsewhere/newest", day(31), b"1234"),
    ]
    assert collect_sorted_rows(
        stage.stage_cleanup_plan(
            spark, tables(datasets=[make_dataset("listed")], stage_files=files)
        )
    ) == [
        ("border", 1, 3, day(1), "wait"),
        ("idle", 2, 2, datetime(2024, 2, 29, 23, 59), "delete"),
        ("listed", 1, 1, datetime(2020, 1, 1), "keep"),
    ]


def test_record_history_has_gap_after_delete_and_keeps_last_change_per_timestamp(
    spark, tables
):
    data_dir = tables(
        portal_records=make_duplicated_records("first", "second"),
        record_changes=CHANGES * 2,
    )
    assert collect_without_dataset_key(records.record_history(spark, data_dir)) == [
        (0, day(5), day(10), 0, "older"),
        (0, day(10), day(12), None, "first"),
        (0, day(20), None, 2, "back"),
        (1, day(10), None, 3, "tied"),
    ]


def test_records_as_of_includes_changes_at_cutoff_timestamp(spark, tables):
    data_dir = tables(
        portal_records=make_duplicated_records("first", "second"),
        record_changes=CHANGES,
    )
    snapshots = {
        as_of_day: collect_sorted_rows(
            records.records_as_of(spark, data_dir, day(as_of_day)), "record_json"
        )
        for as_of_day in (5, 11, 12)
    }
    assert snapshots == {5: [("older",)], 11: [("first",), ("tied",)], 12: [("tied",)]}


def test_undeclared_fields_counts_non_null_values(spark, tables):
    rows = make_duplicated_records(
        {"Name": "x", "extra": 1}, {"extra": "", "never": None}, '{"cut":'
    )
    data_dir = tables(
        descriptor_fetches=make_descriptor_fetches(name="string"), portal_records=rows
    )
    assert collect_without_dataset_key(records.undeclared_fields(spark, data_dir)) == [
        ("Name", 1, "name"),
        ("extra", 2, None),
    ]


def test_type_conformance_suggests_narrowest_compatible_type(spark, tables):
    fetches = make_descriptor_fetches(s="string", n="bigint", m="bigint", f="boolean")
    rows = make_duplicated_records(
        {"n": "NA", "m": "1.5"}, {"n": " 2.5 ", "m": "<5"}, {"n": "3.5"}
    )
    assert collect_without_dataset_key(
        records.type_conformance(
            spark, tables(descriptor_fetches=fetches, portal_records=rows)
        )
    ) == [
        (2, "n", "bigint", 3, 2, " 2.5 ", "double"),
        (3, "m", "bigint", 2, 2, "1.5", "string"),
        (4, "f", "boolean", 0, 0, None, None),
    ]


def test_type_inference_treats_values_with_leading_zeros_as_strings(spark, tables):
    rows = make_duplicated_records(
        {"n": " 1 ", "x": "1", "f": "1", "t": "2024-02-29", "zip": "12", "none": ""},
        {"n": "0", "x": 2.5, "f": True, "t": "NA", "zip": "01", "none": "N/A"},
    )
    assert collect_without_dataset_key(
        records.infer_types(spark, tables(portal_records=rows))
    ) == [
        ("f", 2, "boolean"),
        ("n", 2, "bigint"),
        ("none", 0, "string"),
        ("t", 1, "timestamp_ntz"),
        ("x", 2, "double"),
        ("zip", 2, "string"),
    ]


def test_column_profile_uses_code_points_for_string_order_and_length(spark, tables):
    rows = make_duplicated_records(
        {"a": "😀😀"},
        {"a": "\N{FULLWIDTH TILDE}"},
        {"a": ""},
        {"a": ""},
        {"a": None},
        {},
        "[]",
    )
    assert collect_without_dataset_key(
        records.column_profile(spark, tables(portal_records=rows))
    ) == [("a", 4, 2, 3, "", "😀😀", 2)]


def test_top_values_returns_20_most_frequent_and_breaks_ties_lexicographically(
    spark, tables
):
    rows = make_duplicated_records(
        *({"a": letter} for letter in "zzabcdefghijklmnopqrstuvwxy")
    )
    top_values = collect_sorted_rows(
        records.column_top_values(spark, tables(portal_records=rows)),
        "place",
        "item",
        "item_count",
    )
    assert top_values == [
        (1, "z", 2),
        *((rank, letter, 1) for rank, letter in enumerate("abcdefghijklmnopqrs", 2)),
    ]


def test_candidate_keys_are_non_null_and_minimal(spark, tables):
    rows = make_duplicated_records(
        {"id": 1, "a": 1, "b": 1, "same": 0, "sparse": 1},
        {"id": 2, "a": 1, "b": 2, "same": 0, "sparse": 2},
        {"id": 3, "a": 2, "b": 1, "same": 0},
        {},
    )
    keys = records.candidate_keys(spark, tables(portal_records=rows))
    assert collect_without_dataset_key(keys) == [("a", "b", 2, 3), ("id", "id", 1, 3)]
