"""Ingest CDC envelopes captured as JSON lines."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.model import (
    BIGINT,
    LINE_SCHEMA,
    LSN,
    OP,
    SOURCE_TS,
    STRING,
    SourceTable,
    struct_of,
)
from rowtide.sinks.append_table import AppendTable, append_or_quarantine, open_table
from rowtide.sinks.load import LoadId
from rowtide.sources.json_envelopes import (
    BAD,
    CHANGE,
    ENVELOPE_FIELDS,
    TOMBSTONE,
    image_columns,
    parse_lines,
)
from rowtide.streaming.consumer import Consumer

QUARANTINED_LINE_SCHEMA = struct_of(LINE_SCHEMA, reason=STRING)


def ingest_lines(
    lines: DataFrame,
    row_schema: StructType,
    consumer: Consumer,
    *,
    table: str,
    quarantine_path: str,
    key: str = "id",
) -> StreamingQuery:
    """Append each change with its image cast to ``row_schema``. Quarantine other lines with their parse status."""
    parsed = parse_lines(lines, key).withColumn("reason", nullif("status", lit(CHANGE)))
    columns = ["line_no", "topic", "op", *ENVELOPE_FIELDS, *image_columns(row_schema)]
    target = open_table(lines.sparkSession, table, parsed.select(*columns).schema)
    quarantine = AppendTable(
        lines.sparkSession, quarantine_path, QUARANTINED_LINE_SCHEMA
    )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        append_or_quarantine(batch, columns, target, quarantine, load)

    return consumer.each_batch(parsed, process_batch)


def _has_key(source: SourceTable) -> Column:
    return reduce(and_, map(isnotnull, image_columns(source.with_only().row)))


def ingest_tables(
    lines: DataFrame,
    tables: Mapping[str, SourceTable],
    consumer: Consumer,
    *,
    set_aside_path: str,
    integers_as_text: Collection[str] = (),
) -> StreamingQuery:
    """Route a multi-table feed to one typed changelog per table. ``tables`` maps changelog names to source tables.

    Tombstones are dropped. Malformed lines, including those with an incomplete primary key, and changes to
    unknown tables are quarantined at ``set_aside_path`` with a reason.
    """
    spark = lines.sparkSession
    line_no_schema = struct_of(line_no=BIGINT)
    targets = [
        (open_table(spark, name, struct_of(line_no_schema, src.changelog_schema)), src)
        for name, src in tables.items()
    ]
    quarantine = AppendTable(spark, set_aside_path, QUARANTINED_LINE_SCHEMA)

    has_key = coalesce(
        *(
            when(col("topic") == source.topic, _has_key(source))
            for source in tables.values()
        )
    )
    reason = when((col("status") == BAD) | ~has_key, "bad_line").when(
        has_key.isNull(), "unknown_table"
    )
    parsed = (
        parse_lines(lines, key=None)
        .where(col("status") != TOMBSTONE)
        .withColumn("reason", reason)
    )
    routed = parsed.withColumnsRenamed(
        {"op": OP, "source_ts_ms": SOURCE_TS, "lsn": LSN}
    ).selectExpr(
        "line_no",
        "topic",
        "image",
        OP,
        SOURCE_TS,
        LSN,
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        writes = {
            quarantine: batch.where(isnotnull("reason")).select(
                QUARANTINED_LINE_SCHEMA.names
            )
        }
        for target, source in targets:
            changes = batch.where(isnull("reason") & (col("topic") == source.topic))
            writes[target] = changes.select(
                "line_no",
                *image_columns(source.row, integers_as_text),
                OP,
                SOURCE_TS,
                LSN,
            )
        AppendTable.append_together(writes, load)

    return consumer.each_batch(routed, process_batch, reused=True)
