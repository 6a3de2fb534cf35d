"""Tests for the files written to the lake's staging area."""

from portal_lake.jobs.stage import (
    list_stage,
    load_descriptors,
    pages_to_stage,
    restore_stage,
    stage_pages,
)
from portal_lake.sources.lake import Lake
from tests.helpers import (
    descriptor,
    files_in,
    make_df,
    make_dataset_lookup,
    write_files,
    make_api_page_row,
    collect_sorted_rows,
)

FIELDS = {"b": "string", "a": "bigint"}


def stage(lake: Lake, dataset_ids: list[str], responses: list[dict]) -> None:
    datasets = make_dataset_lookup(
        lake.spark, *(descriptor(dataset_id, FIELDS) for dataset_id in dataset_ids)
    )
    stage_pages(
        lake,
        datasets,
        pages_to_stage(datasets, make_df(lake.spark, "api_pages", responses)),
    )


def test_stage_is_overwritten_with_numbered_page_files_and_descriptor(lake):
    write_files(lake, {"stage/d/PART-000.csv": "old", "stage/d/PART-777.csv": "old"})
    stage(
        lake,
        ["d"],
        [
            make_api_page_row(1, "d", 100, '[{"a":"superseded"}]'),
            make_api_page_row(
                2, "d", 100, '[{"a":1,"extra":2},{"b":"say \\"hi\\", twice"}]'
            ),
            make_api_page_row(3, "d", 20, [["a", "b"]]),
            make_api_page_row(4, "d", 9, [["a", "other"], ["1", " padded "], [None]]),
            make_api_page_row(5, "d", 102, "[]"),
        ],
    )
    assert files_in(lake, "stage") == {
        "d/PART-000.csv": b'a,other\n1, padded \n""\n',
        "d/PART-001.csv": b'b,a\n,1\n"say ""hi"", twice",\n',
        "d/metadata.json": descriptor("d", FIELDS).encode(),
    }


def test_staging_preserves_json_numeric_literals(lake):
    stage(
        lake,
        ["d"],
        [
            make_api_page_row(
                1, "d", 0, '[{"a":12345678901234567.89,"b":[0.0005, 1e400]}]'
            )
        ],
    )
    assert (
        lake.folder.read("stage/d/PART-000.csv")
        == b'b,a\n"[0.0005,1e400]",12345678901234567.89\n'
    )


def test_incomplete_downloads_and_unsafe_ids_leave_files_unchanged(lake, tmp_path):
    write_files(
        lake, {"stage/failed/PART-000.csv": "old", "stage/cut/PART-000.csv": "old"}
    )
    files_before = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    names = ["failed", "cut", "..", "../cut"]
    first_pages = [
        make_api_page_row(index, name, 0, "[{}]") for index, name in enumerate(names)
    ]
    stage(
        lake,
        [*names, "silent"],
        [
            *first_pages,
            make_api_page_row(8, "failed", 1, None, 503),
            make_api_page_row(9, "cut", 1, "[{"),
        ],
    )
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    } == files_before


def test_restore_cannot_write_outside_staging_area(spark, lake):
    keys = [
        "stage/d/_odd name.csv",
        "stage/d/..",
        "stage/../x.csv",
        "stage/d/../../x.csv",
        "delta/d/x.csv",
    ]
    restore_stage(
        lake,
        make_df(
            spark,
            "stage_files",
            [{"object_key": key, "file_bytes": b""} for key in keys],
        ),
    )
    assert collect_sorted_rows(list_stage(lake), "object_key", "size_bytes") == [
        ("stage/d/_odd name.csv", 0)
    ]


def test_malformed_descriptors_are_flagged_without_failing_the_load(lake):
    contents = {
        "good": descriptor("good", FIELDS),
        "empty": "",
        "cut": '{"id":',
        "wide": "{}".encode("utf-16"),
    }
    write_files(
        lake,
        {f"stage/{name}/metadata.json": content for name, content in contents.items()},
    )
    assert collect_sorted_rows(
        load_descriptors(lake), "dataset_id", "readable", "column_count"
    ) == [
        ("cut", False, None),
        ("empty", False, None),
        ("good", True, 2),
        ("wide", False, None),
    ]
