"""Tests that pagination returns each row exactly once for any page size, format and reader count."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from portal_lake.jobs.ingest import build_dataset_list
from portal_lake.sources.paging import (
    CONTENT_TYPES,
    Paging,
    download_pages,
    download_rows,
    fetch_descriptors,
    plan_ranges,
)
from portal_lake.sources.portal import Response
from portal_lake.sources.remote import RemoteDataset
from tests.fake_portal import FakePortal
from tests.helpers import PORTAL, descriptor, collect_sorted_rows

DATASET_SIZES = (0, 1, 4, 5, 6, 15, 103)


def make_portal_with_sequential_rows(**faults: object) -> FakePortal:
    portal = FakePortal(**faults)
    for size in DATASET_SIZES:
        portal.publish(
            descriptor(f"d{size}", {"n": "bigint"}),
            [{"n": str(n)} for n in range(size)],
        )
    return portal


@pytest.mark.parametrize("content_type", CONTENT_TYPES)
@pytest.mark.parametrize(
    ("limit", "readers", "max_rows"),
    [(5, 1, None), (5, 4, None), (5, 3, 3), (1_000, 2, 7)],
)
def test_download_returns_each_row_exactly_once(
    spark, content_type, limit, readers, max_rows
):
    portal = make_portal_with_sequential_rows(max_rows=max_rows)
    datasets = build_dataset_list(spark, PORTAL, list(portal.records))
    df = download_rows(datasets, portal.client, Paging(limit, content_type, readers))
    expected = sorted(
        (f"d{size}", n, [str(n)]) for size in DATASET_SIZES for n in range(size)
    )
    assert collect_sorted_rows(df, "dataset_id", "row_offset", "cells") == expected


def test_large_dataset_is_partitioned_evenly_across_readers(spark):
    pages = download_pages(
        build_dataset_list(spark, PORTAL, ["d103"]),
        make_portal_with_sequential_rows().client,
        Paging(1, readers=4),
    )
    assert (
        collect_sorted_rows(pages.groupBy(F.spark_partition_id()).count(), "count")
        == [(26,)] * 4
    )


@pytest.mark.parametrize(
    ("content_type", "broken", "offset"),
    [
        ("json", Response(500), 5),
        ("csv", Response(200), 5),
        ("json", Response(200, b"[]"), 10),
    ],
)
def test_missing_page_raises_instead_of_truncating_dataset(
    spark, content_type, broken, offset
):
    client = make_portal_with_sequential_rows(
        broken_offset=offset, broken=broken
    ).client
    df = download_rows(
        build_dataset_list(spark, PORTAL, ["d15"]), client, Paging(5, content_type)
    )
    with pytest.raises(PySparkException, match=f"d15 at offset {offset}"):
        df.collect()


def test_failed_probe_does_not_fall_back_to_single_reader(spark):
    client = make_portal_with_sequential_rows(broken_offset=5).client
    ranges = plan_ranges(
        build_dataset_list(spark, PORTAL, ["d103"]), client, Paging(5, readers=4)
    )
    assert collect_sorted_rows(ranges, "range_start", "range_stop") == [
        (0, 30),
        (30, 60),
        (60, 90),
        (90, None),
    ]


def test_unknown_dataset_does_not_block_other_descriptor_fetches(spark):
    portal = make_portal_with_sequential_rows()
    fetches_df = fetch_descriptors(
        build_dataset_list(spark, PORTAL, ["d1", "unknown"]), portal.client
    )
    assert collect_sorted_rows(fetches_df, "dataset_id", "raw_json") == [
        ("d1", portal.descriptors["d1"]),
        ("unknown", None),
    ]


@pytest.mark.parametrize(
    "settings", [{"limit": 0}, {"readers": 0}, {"content_type": "xml"}]
)
def test_rejects_invalid_paging_config(settings):
    with pytest.raises(ValueError, match="must be"):
        Paging(**settings)


def test_remote_dataset_is_readable_without_lake(spark):
    records = [
        {"a b": "x"},
        {"order": "2", "a b": "y", "undeclared": "z"},
        {"order": "2.5"},
    ]
    portal = FakePortal().publish(
        descriptor("d-1", {"order": "bigint", "a b": "string"}), records
    )
    dataset = RemoteDataset(spark, portal.client, PORTAL, "d-1", Paging(2))
    assert (dataset.descriptor.table_name, dataset.descriptor.license_name) == (
        "d_1",
        "Unknown",
    )
    typed_df, rejected_df = dataset.rows()
    assert typed_df.dtypes == [("order", "bigint"), ("a b", "string")]
    assert collect_sorted_rows(typed_df) == [(None, "x"), (2, "y")]
    assert collect_sorted_rows(rejected_df, "order") == [("2.5",)]


def test_remote_dataset_raises_without_descriptor(spark):
    with pytest.raises(ValueError, match="not_json"):
        RemoteDataset(spark, FakePortal().client, PORTAL, "unknown").rows()
