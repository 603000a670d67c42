"""DuckDB reference queries for the plans in ``ingest`` that can be checked without decoding Avro payloads."""

from rowtide.plans.dataset_sql import floor_to

TABLE_CREATE_IF_NEEDED = "SELECT * FROM customer_changelog"

TABLE_APPEND_SINK = "SELECT * FROM customer_changelog"

WINDOWED_TEXT_SINK = f"SELECT {floor_to('__source_ts_ms', 86_400_000)} AS window_start_ms, * FROM customer_changelog"

ROW_TO_TEXT = (
    "SELECT to_json(customer_changelog)::VARCHAR AS line FROM customer_changelog"
)
