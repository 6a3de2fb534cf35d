"""Example-based tests for the descriptor, catalog and run log plans."""

import json
import math
from datetime import datetime, timedelta

import pytest

from portal_lake.plans import catalog, descriptors
from tests.helpers import descriptor, collect_sorted_rows


def day(day_number: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=day_number - 1)


def second(offset_seconds: float) -> datetime:
    return datetime(2024, 3, 10, 1, 30) + timedelta(seconds=offset_seconds)


def make_fetches(*responses: str | tuple[str, str]) -> list[tuple]:
    """Build one descriptor fetch row per response, on consecutive days. The portal defaults to ``p``."""
    portal_responses = (
        response if isinstance(response, tuple) else ("p", response)
        for response in responses
    )
    return [
        (n, portal, json.loads(body)["id"], day(n), body)
        for n, (portal, body) in enumerate(portal_responses, 1)
    ]


def log(*entries: tuple) -> list[dict]:
    """Build run log rows for portal ``p``.

    Each entry is (dataset, run, step, outcome, offset in seconds), optionally followed by row count and attempt.
    """
    field_names = (
        "dataset_id",
        "run_id",
        "step_name",
        "outcome",
        "logged_at",
        "rows_done",
        "attempt",
    )
    records = (dict(zip(field_names, entry, strict=False)) for entry in entries)
    timestamped_records = (
        record | {"logged_at": second(record["logged_at"])} for record in records
    )
    return [
        {"log_id": log_id, "portal": "p", "attempt": 1, **record}
        for log_id, record in enumerate(timestamped_records)
    ]


def columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def make_catalog_record(
    record_id: int,
    table_name: str,
    table_path: str,
    registered_day: int,
    **metadata: str,
) -> dict:
    name_fields = {"catalog_name": "c", "schema_name": "s", "table_name": table_name}
    return {
        "record_id": record_id,
        **name_fields,
        "table_path": table_path,
        "registered_at": day(registered_day),
        **metadata,
    }


VIEW_FETCHES = make_fetches(
    *(
        descriptor(dataset_id, modifyingViewUid=parent_id)
        for dataset_id, parent_id in {
            "a": None,
            "b": "a",
            "c": "b",
            "d": "gone",
            "e": "f",
            "f": "e",
            "g": "e",
        }.items()
    ),
    ("q", descriptor("h", modifyingViewUid="a")),
)


def test_schema_changes_skip_invalid_fetches_and_ignore_column_order(spark, tables):
    fetches = make_fetches(
        descriptor("d", {"a": "bigint", "b": "string"}),
        descriptor("d", {"b": "string", "a": "bigint"}),
        descriptor("d", {"a": "double", "B": "string"}),
    )
    data_dir = tables(
        descriptor_fetches=[
            *fetches,
            fetches[2],
            (9, "p", "d", day(2.5), descriptor("another")),
        ]
    )
    assert collect_sorted_rows(
        descriptors.schema_changes(spark, data_dir).drop("portal", "dataset_id")
    ) == [
        (3, day(3), "B", "added", None, "string"),
        (3, day(3), "a", "retyped", "bigint", "double"),
        (3, day(3), "b", "dropped", "string", None),
    ]


def test_reverting_metadata_creates_new_version(spark, tables):
    fetches = make_fetches(
        *(descriptor("d", name=title) for title in (None, None, "Named", None))
    )
    versions_df = descriptors.descriptor_history(
        spark, tables(descriptor_fetches=fetches * 2)
    )
    assert collect_sorted_rows(
        versions_df,
        "version_no",
        "title",
        "license_name",
        "valid_from",
        "valid_to",
        "fetches",
    ) == [
        (1, None, "Unknown", day(1), day(3), 2),
        (2, "Named", "Unknown", day(3), day(4), 1),
        (3, None, "Unknown", day(4), None, 1),
    ]


def test_view_lineage_detects_roots_missing_parents_and_cycles(spark, tables):
    assert collect_sorted_rows(
        descriptors.view_lineage(spark, tables(descriptor_fetches=VIEW_FETCHES))
    ) == [
        ("p", "a", None, "rooted", "a", 0),
        ("p", "b", "a", "rooted", "a", 1),
        ("p", "c", "b", "rooted", "a", 2),
        ("p", "d", "gone", "dangling", "d", 0),
        ("p", "e", "f", "loop", None, None),
        ("p", "f", "e", "loop", None, None),
        ("p", "g", "e", "loop", None, None),
        ("q", "h", "a", "dangling", "h", 0),
    ]


def test_changes_propagate_to_each_downstream_view_once_despite_cycles(spark, tables):
    changed_ids = ("a", "a", "b", "gone", "f")
    changes = [
        (n, "p", dataset_id, 1, n == 2, day(n), day(30), None)
        for n, dataset_id in enumerate(changed_ids, 1)
    ]
    assert collect_sorted_rows(
        descriptors.refresh_impact(
            spark, tables(descriptor_fetches=VIEW_FETCHES, record_changes=changes * 2)
        )
    ) == [
        ("p", "a", 1, 2, day(2), 0),
        ("p", "b", 2, 3, day(3), 0),
        ("p", "c", 2, 3, day(3), 1),
        ("p", "d", 1, 1, day(4), 1),
        ("p", "e", 1, 1, day(5), 1),
        ("p", "f", 1, 1, day(5), 0),
        ("p", "g", 1, 1, day(5), 2),
    ]


def test_dataset_families_link_by_id_lineage_or_matching_three_column_schema(
    spark, tables
):
    fetches = make_fetches(
        ("q", descriptor("a", columns("xyz"))),
        ("r", descriptor("b", columns("zyx"))),
        ("r", descriptor("c", modifyingViewUid="b")),
        descriptor("c"),
        descriptor("d", columns("xy"), modifyingViewUid="a"),
        descriptor("e", columns("xy")),
    )
    assert collect_sorted_rows(
        descriptors.dataset_families(spark, tables(descriptor_fetches=fetches))
    ) == [
        ("p", "c", "p", "c", 4),
        ("p", "d", "p", "d", 1),
        ("p", "e", "p", "e", 1),
        ("q", "a", "p", "c", 4),
        ("r", "b", "p", "c", 4),
        ("r", "c", "p", "c", 4),
    ]


def test_similar_schemas_require_80_percent_similarity_ignoring_case(spark, tables):
    schemas = {"a": "wxyz", "b": "ZYXW", "c": "vwxyz", "d": "wxy", "e": "xy", "f": "xy"}
    data_dir = tables(
        descriptor_fetches=make_fetches(
            *(
                descriptor(dataset_id, columns(names))
                for dataset_id, names in schemas.items()
            )
        )
    )
    pairs = collect_sorted_rows(
        descriptors.similar_schemas(spark, data_dir),
        "dataset_id_a",
        "dataset_id_b",
        "similarity",
    )
    assert pairs == [("a", "b", 1.0), ("a", "c", 0.8), ("b", "c", 0.8)]


def test_ingest_report_uses_latest_successful_load_even_with_null_row_count(
    spark, tables
):
    log_rows = log(
        ("a-1", 1, "publish", "succeeded", 5, 10),
        ("a-1", 2, "publish", "succeeded", 5, None),
        ("a-1", 3, "publish", "failed", 9),
        ("b", 4, "publish", "succeeded", 1, 7),
        ("c", 5, "stage", "succeeded", 1, 7),
    )
    fetches = make_fetches(
        descriptor("a-1", description="Not the title", license={"name": "Open"})
    )
    assert collect_sorted_rows(
        catalog.ingest_report(
            spark, tables(descriptor_fetches=fetches, run_log=log_rows * 2)
        )
    ) == [
        (
            "p",
            "a-1",
            "Open",
            "stage/a-1/",
            "a_1",
            "Title of a-1",
            "delta/p/a-1",
            2,
            second(5),
            None,
        ),
        ("p", "b", "Unknown", "stage/b/", "b", None, "delta/p/b", 1, second(1), 7),
    ]


def test_overlap_is_reported_against_earlier_run_that_ends_last(spark, tables):
    run_intervals = {
        1: ("d", 0, 100),
        2: ("d", 10, 20),
        3: ("d", 90, 130),
        4: ("d", 130, 140),
        5: ("e", 5, 6),
    }
    entries = [
        (dataset_id, run_id, "stage", "started", offset)
        for run_id, (dataset_id, *offsets) in run_intervals.items()
        for offset in offsets
    ]
    overlaps_df = catalog.overlapping_runs(spark, tables(run_log=log(*entries)))
    assert collect_sorted_rows(
        overlaps_df, "run_id", "earlier_run_id", "overlap_ms"
    ) == [(2, 1, 10_000), (3, 1, 10_000)]


def test_step_reliability_counts_successful_retry_as_success(spark, tables):
    log_rows = log(
        ("d", 1, "stage", "failed", 0),
        ("d", 1, "stage", "succeeded", 1, 5, 2),
        ("d", 2, "stage", "failed", 2),
        ("d", 3, "stage", "started", 3),
        ("d", 1, "publish", "succeeded", 4),
    )
    reliability_df = catalog.step_reliability(spark, tables(run_log=log_rows * 2))
    assert collect_sorted_rows(reliability_df) == [
        ("p", "publish", 1, 1, 0, 0, 0),
        ("p", "stage", 3, 1, 1, 1, 1),
    ]


def test_download_time_model_fits_only_stages_with_row_counts_lasting_up_to_one_hour(
    spark, tables
):
    stage_metrics = {
        1: (12.5, 10),
        2: (32.5, 30),
        3: (3_600.001, 5),
        4: (-1, 5),
        5: (9, None),
    }
    start_entries = [("d", run_id, "stage", "started", 0) for run_id in stage_metrics]
    end_entries = [
        ("d", run_id, "stage", "succeeded", *metrics)
        for run_id, metrics in stage_metrics.items()
    ]
    [(portal, *model)] = collect_sorted_rows(
        catalog.download_time_model(
            spark, tables(run_log=log(*start_entries, *end_entries))
        )
    )
    assert (portal, model) == ("p", pytest.approx([2, 22.5, 2.5, 1]))


def test_catalog_drift_classifies_entries_as_current_outdated_or_orphan(spark, tables):
    records = [
        make_catalog_record(2, "a", "delta/p/a", 1, title="Superseded"),
        make_catalog_record(
            1, "a", "delta/p/a", 2, title="Title of a", license_name="Unknown"
        ),
        make_catalog_record(3, "b", "delta/p/b", 1, title="title of b"),
        make_catalog_record(4, "c", "delta/q/c", 1),
    ]
    data_dir = tables(
        catalog_records=records,
        descriptor_fetches=make_fetches(*map(descriptor, "abc")),
    )
    assert collect_sorted_rows(
        catalog.catalog_drift(spark, data_dir),
        "record_id",
        "superseded",
        "verdict",
        "changed_fields",
    ) == [
        (1, 1, "current", []),
        (3, 0, "outdated", ["title", "license_name"]),
        (4, 0, "orphan", []),
    ]


def test_name_collisions_ignore_case_and_mark_latest_path_active(spark, tables):
    registrations = [
        ("T", "x", 1),
        ("t", "X", 2),
        ("t", "x", 2),
        ("t ", "y", 3),
        ("u", "z", 1),
        ("U", "z", 2),
    ]
    data_dir = tables(
        catalog_records=[
            make_catalog_record(n, *record) for n, record in enumerate(registrations)
        ]
    )
    assert collect_sorted_rows(catalog.catalog_name_collisions(spark, data_dir)) == [
        ("c", "s", "t", "X", 2, 1, day(2), False),
        ("c", "s", "t", "x", 2, 2, day(1), True),
    ]


def test_license_rollup_includes_all_grouping_levels(spark, tables):
    fetches = make_fetches(
        descriptor("a", description="  "),
        descriptor("b", description="Text", publicationDate=0, license={"name": "ALL"}),
        ("q", descriptor("c", description="Text")),
    )
    epoch = datetime(1970, 1, 1)
    assert collect_sorted_rows(
        catalog.license_rollup(spark, tables(descriptor_fetches=fetches))
    ) == [
        ("both", "p", "ALL", 1, 0, 0, epoch),
        ("both", "p", "Unknown", 1, 1, 1, None),
        ("both", "q", "Unknown", 1, 0, 1, None),
        ("license", "ALL", "ALL", 1, 0, 0, epoch),
        ("license", "ALL", "Unknown", 2, 1, 2, None),
        ("portal", "p", "ALL", 2, 1, 1, epoch),
        ("portal", "q", "ALL", 1, 0, 1, None),
        ("total", "ALL", "ALL", 3, 1, 2, epoch),
    ]


def test_catalog_search_scores_whole_words_with_bm25(spark, tables):
    fetches = make_fetches(
        descriptor("a", name="Water", description="water-use"),
        descriptor("b", name="WATER"),
        descriptor("c", name="Waters inspections"),
    )
    results = collect_sorted_rows(
        catalog.catalog_search(spark, tables(descriptor_fetches=fetches)),
        "place",
        "dataset_id",
        "score",
    )
    idf = math.log(1 + 1.5 / 2.5)
    assert results == [
        (1, "b", pytest.approx(idf * 2.2 / 1.75)),
        (2, "a", pytest.approx(idf * 4.4 / 3.65)),
    ]


def test_failures_are_grouped_by_normalized_error_message(spark, tables):
    log_rows = log(
        ("d", 1, "publish", "failed", 1),
        ("e", 2, "publish", "failed", 5),
        ("e", 2, "stage", "failed", 3),
        ("d", 1, "publish", "succeeded", 2),
        ("e", 2, "publish", "succeeded", 4),
    )
    log_rows[0]["error_text"], log_rows[1]["error_text"] = (
        'bad "1.5" in row 7',
        'bad "x" in row 12\n  while retrying',
    )
    assert collect_sorted_rows(
        catalog.failure_causes(spark, tables(run_log=log_rows * 2))
    ) == [
        ("p", "publish", 'bad "?" in row #', 2, 1, 2, second(1), second(5)),
        ("p", "stage", "", 1, 0, 1, second(3), second(3)),
    ]


def test_next_expected_update_is_last_update_plus_mean_interval(spark, tables):
    update_days = {"often": (0, 0, 1, 4, 10**9), "once": (2,), "never": ()}
    responses = [
        descriptor(dataset_id, rowsUpdatedAt=86_400 * epoch_day)
        for dataset_id, epoch_days in update_days.items()
        for epoch_day in epoch_days
    ]
    data_dir = tables(
        descriptor_fetches=make_fetches(
            *responses, descriptor("never", rowsUpdatedAt="yesterday")
        )
    )
    assert collect_sorted_rows(descriptors.update_cadence(spark, data_dir)) == [
        ("p", "often", 3, datetime(1970, 1, 5), 2.0, datetime(1970, 1, 7)),
        ("p", "once", 1, datetime(1970, 1, 3), None, None),
    ]
