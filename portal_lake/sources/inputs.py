"""The lake's raw input tables, each stored as ``{data_dir}/{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    # The datasets to ingest, with their descriptors and any manual type overrides.
    "datasets": """
        dataset_id string, portal string, catalog_name string, schema_name string,
        type_overrides array<struct<field_name: string, spark_type: string>>, raw_json string""",
    # The response to each descriptor request.
    "descriptor_fetches": """
        fetch_id bigint, portal string, dataset_id string, fetched_at timestamp_ntz, raw_json string""",
    # The response to each page request.
    "api_pages": """
        request_id bigint, dataset_id string, content_type string, page_offset bigint, page_limit int,
        http_status int, requested_at timestamp_ntz, elapsed_ms int, json_body string,
        csv_rows array<array<string>>""",
    # The rows that the portals currently serve for those datasets, ordered by row_id.
    "served_rows": "row_id bigint, dataset_id string, record_json string",
    # An archive of the stage: one row per file.
    "stage_files": "object_key string, modified_at timestamp_ntz, file_bytes binary",
    # Rows of the portals' datasets, as JSON objects.
    "portal_records": """
        row_id bigint, portal string, dataset_id string, updated_at timestamp_ntz, record_json string""",
    # Change feed for those rows: updates, inserts and deletes.
    "record_changes": """
        change_id bigint, portal string, dataset_id string, row_id bigint, is_deleted boolean,
        updated_at timestamp_ntz, received_at timestamp_ntz, record_json string""",
    # A dataset of yearly measures by location, as raw strings from the portal.
    "indicator_rows": """
        row_id bigint, location_code string, location_name string, report_year string, data_source string,
        topic_id string, topic_name string, measure_id string, measure_name string, data_value string,
        value_unit string, value_type string, geolocation string, source_note string, released_at string,
        is_final string""",
    # All catalog registrations from previous runs.
    "catalog_records": """
        record_id bigint, catalog_name string, schema_name string, table_name string, title string,
        description string, table_path string, license_name string, pub_date timestamp_ntz,
        registered_at timestamp_ntz""",
    # Step-level log entries from previous runs.
    "run_log": """
        log_id bigint, run_id bigint, portal string, dataset_id string, step_name string, attempt int,
        outcome string, logged_at timestamp_ntz, rows_done bigint, error_text string""",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )
