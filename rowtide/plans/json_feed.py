"""Plans that parse, ingest and join the tables in a multi-table JSON Lines change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import DataType

from rowtide.functions.columns import is_delete
from rowtide.functions.frames import union_by_name
from rowtide.functions.json_values import cast_if_type_matches
from rowtide.jobs.maintenance import write_replicas
from rowtide.model import (
    BIGINT,
    LSN,
    METADATA_SCHEMA,
    SOURCE_TS,
    STRING,
    SourceTable,
    struct_of,
)
from rowtide.operators import relations
from rowtide.operators.change_audits import deduplicate_resends
from rowtide.operators.discovery import profile_fields
from rowtide.plans.dataset import (
    DEPOT_CUSTOMERS,
    DEPOT_ORDERS,
    DEPOT_TABLES,
    Dataset,
    PlanRun,
)
from rowtide.sources.json_envelopes import CHANGE, image_columns, parse_changes
from rowtide.storage import materialize, empty_dataframe
from rowtide.streaming.json_ingest import ingest_lines, ingest_tables
from rowtide.streaming.replicas import maintain_joined_view

# Common output columns used when unioning the feed's tables.
OVERVIEW = struct_of(
    email=STRING, customer_id=BIGINT, status=STRING, total_cents=BIGINT, town=STRING
)


def _read_typed_changes(
    spark: SparkSession, data_dir: str, tables: list[SourceTable], **fields: DataType
) -> DataFrame:
    changes = parse_changes(Dataset(spark, data_dir).read("envelope_lines"))
    table_changes = changes.where(col("topic").isin([table.topic for table in tables]))
    return table_changes.select(
        "topic", "id", "lsn", "line_no", "op", *image_columns(struct_of(**fields))
    )


def envelope_json_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON lines into a typed table and a quarantine table, and return each line's parse result."""
    run = PlanRun(spark, "lines")
    lines = Dataset(spark, data_dir).stream("envelope_lines")
    ingest_lines(
        lines,
        DEPOT_CUSTOMERS.row,
        run.consumer(),
        table=run.path("table"),
        quarantine_path=run.path("other"),
    )
    changes = run.appended("table").withColumn("status", lit(CHANGE))
    columns = [
        "line_no",
        "status",
        "topic",
        "op",
        "lsn",
        "source_ts_ms",
        "capture_ts_ms",
        *DEPOT_CUSTOMERS.row.names,
    ]
    return union_by_name(
        changes.select(columns),
        run.appended("other").selectExpr("line_no", "reason AS status"),
    )


def multi_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed to one typed, append-only table per source table, and return the union of all three."""
    run = PlanRun(spark, "tables")
    lines = Dataset(spark, data_dir).stream("envelope_lines")
    tables_by_path = {run.path(table.topic): table for table in DEPOT_TABLES}
    ingest_tables(
        lines,
        tables_by_path,
        run.consumer(),
        set_aside_path=run.path("set_aside"),
        integers_as_text=["postal_code"],
    )
    ingested_changes = union_by_name(
        *(
            run.appended(table.topic).withColumn("topic", lit(table.topic))
            for table in DEPOT_TABLES
        )
    )
    return ingested_changes.select(
        "line_no", "topic", "id", *METADATA_SCHEMA.names, *OVERVIEW.names, "postal_code"
    )


def envelope_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of every table in the feed, showing when each first appeared or changed type."""
    return profile_fields(
        parse_changes(Dataset(spark, data_dir).read("envelope_lines"))
    )


def multi_table_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a current-state replica of every table in the feed and return their union."""
    replica_dfs = [
        empty_dataframe(
            spark,
            struct_of(
                struct_of(topic=STRING, id=BIGINT, lsn=BIGINT, source_ts_ms=BIGINT),
                OVERVIEW,
            ),
        )
    ]
    lines = Dataset(spark, data_dir).read("envelope_lines")
    for topic, replica in write_replicas(
        lines, PlanRun(spark, "replicas").folder
    ).items():
        available_fields = [
            field for field in OVERVIEW if field.name in replica.schema.names
        ]
        value_columns = [
            cast_if_type_matches(col(field.name).cast("variant"), field.dataType).alias(
                field.name
            )
            for field in available_fields
        ]
        metadata_columns = [
            lit(topic).alias("topic"),
            "id",
            col(LSN).alias("lsn"),
            col(SOURCE_TS).alias("source_ts_ms"),
        ]
        replica_dfs.append(replica.read().select(*metadata_columns, *value_columns))
    return union_by_name(*replica_dfs)


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order change to its customer's state as of that change's LSN."""
    fields = {
        "customer_id": BIGINT,
        "total_cents": BIGINT,
        "last_name": STRING,
        "email": STRING,
    }
    typed_changes = _read_typed_changes(
        spark, data_dir, [DEPOT_ORDERS, DEPOT_CUSTOMERS], **fields
    )
    changes = materialize(deduplicate_resends(typed_changes, sent_order="line_no"))
    is_order = col("topic") == DEPOT_ORDERS.topic
    orders = changes.where(is_order).select(
        "id", "lsn", "op", "customer_id", "total_cents"
    )
    joined = relations.join_as_of(
        orders, changes.where(~is_order), "customer_id", ["last_name", "email"]
    )
    is_deleted = is_delete("parent.op")
    customer_columns = {
        "customer_lsn": col("parent.lsn"),
        "customer_state": when(isnull("parent"), "unknown")
        .when(is_deleted, "deleted")
        .otherwise("alive"),
        "last_name": when(~is_deleted, col("parent.last_name")),
        "email": when(~is_deleted, col("parent.email")),
    }
    return (
        joined.withColumns(customer_columns)
        .drop("parent")
        .withColumnsRenamed({"id": "order_id", "lsn": "order_lsn"})
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active orders and addresses whose customer was deleted or never captured."""
    latest_changes = materialize(
        relations.latest_changes_per_row(
            _read_typed_changes(spark, data_dir, DEPOT_TABLES, customer_id=BIGINT)
        )
    )
    is_customer = col("topic") == DEPOT_CUSTOMERS.topic
    return relations.find_orphans(
        latest_changes.where(~is_customer),
        latest_changes.where(is_customer),
        "customer_id",
    )


def stream_order_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain and return a materialized view of active orders joined to their customers."""
    run = PlanRun(spark, "view")
    changes = parse_changes(Dataset(spark, data_dir).stream("envelope_lines"))
    orders = DEPOT_ORDERS.with_only("customer_id", "status", "total_cents")
    customers = DEPOT_CUSTOMERS.with_only("last_name", "email")
    maintain_joined_view(
        changes, orders, customers, "customer_id", run.path("view"), run.consumer()
    )
    return run.current("view").withColumnsRenamed(
        {"id": "order_id", "parent_found": "customer_found"}
    )
