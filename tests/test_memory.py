"""Tests that Python worker memory usage stays bounded regardless of input size."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from portal_lake.jobs.publish import table_targets
from portal_lake.operators.chunks import build_file_chunks
from portal_lake.settings import BATCH_BYTES, MIB
from portal_lake.sources.files import read_files, write_files_lazily
from portal_lake.sources.paging import Paging, download_ranges, plan_ranges
from portal_lake.sources.portal import PortalClient, Response
from portal_lake.sources.table_reader import scan_values
from portal_lake.sources.table_writer import DEFAULT_LAYOUT, _PartitionWriter
from portal_lake.sources.tasks import create_single_row_df
from tests.helpers import (
    PORTAL,
    configured,
    descriptor,
    make_df,
    make_dataset_lookup,
    write_files,
    collect_sorted_rows,
)


@pytest.fixture
def batches(spark, monkeypatch, tmp_path):
    """Yield a function listing mapInArrow input and output batch sizes in bytes, with the session's limit unset."""
    log_path = tmp_path / "batches"
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def log_batch_sizes(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            with log_path.open("a") as log_file:
                log_file.write(f"{batch.nbytes}\n")
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batch_iter: log_batch_sizes(func(log_batch_sizes(batch_iter))),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    with configured(spark, {BATCH_BYTES.key: str(MIB)}):
        spark.conf.unset(BATCH_BYTES.key)
        yield lambda: list(map(int, log_path.read_text().split()))


def test_download_emits_one_full_page_per_batch(spark, batches):
    body = b"[" + b",".join([b'{"s":"%s"}' % (b"x" * 200)] * 2_000) + b"]"
    client = PortalClient(transport=lambda *request: Response(200, body))
    paging = Paging(2_000, readers=1)
    gap_df = make_df(
        spark,
        "portal string, dataset_id string, gap_start long, gap_stop long",
        [(PORTAL, "d", 0, 40_000)],
    )
    pages = download_ranges(plan_ranges(gap_df, client, paging), client, paging)
    assert pages.agg(F.sum("rows_received"), F.sum(F.length("json_body"))).first() == (
        40_000,
        20 * len(body),
    )
    assert max(batches()) < 2 * len(body)


def test_files_are_written_in_bounded_batches(spark, lake, batches):
    files = spark.range(40, numPartitions=1).select(
        F.format_string("files/%d", "id").alias("object_key"),
        F.lpad(F.col("id").cast("string"), MIB // 2, "0")
        .cast("binary")
        .alias("file_bytes"),
    )
    assert write_files_lazily(lake.folder, files).count() == 40
    assert [file.size for file in lake.folder.data_files("files")] == [MIB // 2] * 40
    assert max(batches()) < 4 * MIB


def test_files_are_read_in_bounded_batches(spark, lake, batches):
    stored_files = {f"stage/d/{i}": bytes([i]) * (MIB // 2) for i in range(40)}
    write_files(lake, stored_files)
    listing = [
        ("d", "stage/d/15-none", None),
        *(("d", key, MIB // 2) for key in stored_files),
    ]
    files = make_df(
        spark, "dataset_id string, object_key string, size_bytes long", listing
    )
    contents_df = read_files(lake.folder, files, least_bytes=64 * MIB).select(
        "object_key", "file_bytes"
    )
    assert dict(contents_df.collect()) == {**stored_files, "stage/d/15-none": None}
    assert max(batches()) < 4 * MIB


def test_wide_rows_are_scanned_in_bounded_batches(spark, lake, batches):
    texts = [f"{i:010000d}" for i in range(2_000)]
    with lake.folder.create("table/part-0.parquet") as sink:
        pq.write_table(pa.table({"s": texts}), sink, row_group_size=900)
    values = scan_values(lake, create_single_row_df(spark, table_path="table"))
    assert collect_sorted_rows(values, "text_value") == [(text,) for text in texts]
    assert max(batches()) < 4 * MIB


def test_row_group_buffer_does_not_retain_source_batches(spark, lake):
    # Synthetic input: one valid record and one long invalid value that is recorded in the notes.
    content = b"n\n1\n" + b"x" * (MIB // 4)
    files = make_df(
        spark,
        "dataset_id string, object_key string, file_bytes binary",
        [("d", "stage/d/a.csv", content)],
    )
    targets = table_targets(
        make_dataset_lookup(spark, descriptor("d", {"n": "bigint"}))
    )
    [batch] = build_file_chunks(targets.attach(files)).toArrow().to_batches()
    writer = _PartitionWriter(lake.folder, DEFAULT_LAYOUT)
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(40):
        writer.append(pa.ipc.read_record_batch(batch.serialize(), batch.schema))
    assert pa.total_allocated_bytes() - baseline_bytes < MIB
    assert [file["row_count"] for file in writer.close()] == [40]
