"""Streaming ingestion of encoded change events into append-only tables or text files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    isnotnull,
    lit,
    nullif,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.avro_schema import parse_schema, to_spark_type
from rowtide.functions.frames import union_by_name
from rowtide.functions.wire import ReaderSchema
from rowtide.jobs.topics import load_subject, subject_table_schema
from rowtide.model import (
    BIGINT,
    DELIVERY_SCHEMA,
    INT,
    LSN,
    MESSAGE_ID,
    QUARANTINED_MESSAGE_SCHEMA,
    STRING,
    SourceTable,
    struct_of,
)
from rowtide.operators import codec
from rowtide.operators.changelog import has_key_and_lsn
from rowtide.operators.skew import prefilter_by_batch_keys
from rowtide.sinks.append_table import AppendTable, append_or_quarantine, open_table
from rowtide.sinks.load import Destination, LoadId
from rowtide.sinks.window_files import SingleWindowWriter, WindowFiles, WindowWriter
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.topics import KeyedTopic
from rowtide.storage import cached
from rowtide.streaming.consumer import Consumer

log = logging.getLogger(__name__)

FAILED_ROW_SCHEMA = struct_of(
    DELIVERY_SCHEMA, schema_id=BIGINT, reason=STRING, field_name=STRING
)
VERDICTS = ("accepted", "rejected", "dropped")


def ingest_topic(
    topic: KeyedTopic,
    registry: SchemaRegistry,
    source: SourceTable,
    consumer: Consumer,
    *,
    table: str | None = None,
    output: WindowFiles | str | None = None,
    start: str = "earliest",
    strict: bool = True,
) -> StreamingQuery:
    """Append a keyed topic's change events to ``table``, or to windowed files instead if ``output`` is given.

    In strict mode, the job fails on the first message that is not a complete row with exactly matching types.
    The error identifies the message, and nothing from its batch is committed. Otherwise, invalid fields become
    null, and undecodable messages are quarantined with the failure reason at ``consumer.state_path("skipped")``.
    """
    if table is None and output is None:
        raise ValueError("give a table or an output path")
    messages = topic.stream(consumer, start)
    spark = messages.sparkSession
    passthrough_cols = [] if output is None else ["msg_ts"]
    if output is None:
        target = open_table(spark, table, source.changelog_schema)
    else:
        files = WindowFiles(spark, output) if isinstance(output, str) else output
        target = WindowWriter(files, consumer.state_path("journal"))
    quarantine = None if strict else _open_skipped_table(spark, consumer)

    def load_batch(batch: DataFrame, load: LoadId) -> None:
        _decode_and_append(
            batch,
            registry.refreshed(),
            source,
            target,
            quarantine,
            load,
            passthrough_cols,
        )

    return consumer.each_batch(
        (
            messages.select(*MESSAGE_ID, "msg_value", *passthrough_cols)
            if strict
            else messages
        ),
        load_batch,
    )


def _open_skipped_table(spark: SparkSession, consumer: Consumer) -> AppendTable:
    return AppendTable(
        spark, consumer.state_path("skipped"), QUARANTINED_MESSAGE_SCHEMA
    )


def _decode_and_append(
    messages: DataFrame,
    registry: SchemaRegistry,
    source: SourceTable,
    target: Destination,
    quarantine: AppendTable | None,
    load: LoadId,
    passthrough_cols: Sequence[str] = (),
) -> None:
    """Decode a batch and append it to ``target``. Decoding is strict unless a ``quarantine`` table is given."""
    if quarantine is None:
        reader_schema = ReaderSchema.exact(source.changelog_schema, source.ints)
        target.append(
            codec.decode_strict(messages, registry, reader_schema, passthrough_cols),
            load,
        )
    else:
        decoded = codec.decode(
            messages, registry, ReaderSchema.for_table(source.changelog_schema)
        )
        classified = decoded.withColumn(
            "reason", nullif(codec.outcome(), lit("decoded"))
        )
        append_or_quarantine(
            classified,
            [*passthrough_cols, "decoded.record.*"],
            target,
            quarantine,
            load,
        )


def ingest_by_processing_time(
    topic: KeyedTopic,
    registry: SchemaRegistry,
    source: SourceTable,
    consumer: Consumer,
    *,
    files: WindowFiles,
    start: str = "earliest",
    strict: bool = True,
) -> StreamingQuery:
    """Write change events to files like ``ingest_topic``, but window them by processing time.

    Processing time is the batch start time, which Spark checkpoints, so a retried batch maps to the same window.
    There is no late data, so the output is append-only.
    """
    messages = topic.stream(consumer, start).withColumn(
        "read_ms", unix_millis(current_timestamp())
    )
    quarantine = None if strict else _open_skipped_table(files.spark, consumer)

    def load_batch(batch: DataFrame, load: LoadId) -> None:
        if first_row := batch.select("read_ms").first():
            _decode_and_append(
                batch,
                registry.refreshed(),
                source,
                SingleWindowWriter(files, first_row.read_ms),
                quarantine,
                load,
            )

    return consumer.each_batch(messages, load_batch)


def log_counts(load: LoadId, counts: Mapping[str, int]) -> None:
    log.log(
        logging.WARNING if counts["dropped"] else logging.INFO,
        "batch %d: %s",
        load.sequence,
        dict(counts),
    )


def ingest_bus(
    deliveries: DataFrame,
    registry: SchemaRegistry,
    source: SourceTable,
    consumer: Consumer,
    *,
    table: str,
    failed_rows_path: str,
    report: Callable[[LoadId, Mapping[str, int]], None] = log_counts,
) -> StreamingQuery:
    """Validate each payload's full record against the schema of ``table`` and append the valid records.

    ``deliveries`` is any delivery stream, from a ``BusTopic`` or from ``to_deliveries`` on a value-only Kafka topic.
    Bad payloads never fail the job: undecodable ones are dropped, and those that fail validation are written to
    ``failed_rows_path`` with the reason. ``report`` receives each batch's accepted, rejected and dropped counts.
    """
    target = open_table(deliveries.sparkSession, table, source.changelog_schema)
    failed_table = AppendTable(
        deliveries.sparkSession, failed_rows_path, FAILED_ROW_SCHEMA
    )

    def load_batch(batch: DataFrame, load: LoadId) -> None:
        schema = target.schema
        validated = codec.validate_against_table(
            batch, registry.refreshed(), ReaderSchema.for_table(schema), "payload"
        )
        failure = when(isnotnull("reason"), struct(*FAILED_ROW_SCHEMA.names)).alias(
            "_failure"
        )
        with cached(
            validated.select("record.*", col("verdict").alias("_verdict"), failure)
        ) as results:
            accepted = results.where("_verdict = 'accepted'").select(schema.names)
            rejected = results.where("_verdict = 'rejected'").select("_failure.*")
            AppendTable.append_together(
                {target: accepted, failed_table: rejected}, load
            )
            counts = dict.fromkeys(VERDICTS, 0) | dict(
                results.groupBy("_verdict").count().collect()
            )
        report(load, counts)

    return consumer.each_batch(deliveries, load_batch)


def ingest_subject(
    topic: KeyedTopic,
    registry: SchemaRegistry,
    subject: str,
    columns: StructType,
    consumer: Consumer,
    *,
    table: str,
    quarantine_path: str,
) -> StreamingQuery:
    """Run ``load_subject`` on each micro-batch of ``topic``."""
    messages = topic.stream(consumer)
    open_table(messages.sparkSession, table, subject_table_schema(columns))

    def load_batch(batch: DataFrame, load: LoadId) -> None:
        load_subject(
            batch, registry.refreshed(), subject, columns, table, quarantine_path, load
        )

    return consumer.each_batch(messages, load_batch)


def ingest_evolving(
    topic: KeyedTopic,
    registry: SchemaRegistry,
    source: SourceTable,
    consumer: Consumer,
    *,
    table: str,
    quarantine_path: str,
) -> StreamingQuery:
    """Append change events with schema evolution, adding a nullable column for each new field in the topic's subject.

    A column's type comes from the earliest schema version containing the field, so it is independent of message
    arrival order. Records with a value incompatible with its column type are quarantined.
    """
    messages = topic.stream(consumer)
    target = open_table(messages.sparkSession, table, source.changelog_schema)
    quarantine = AppendTable(
        messages.sparkSession, quarantine_path, QUARANTINED_MESSAGE_SCHEMA
    )
    base_reader_schema = ReaderSchema.for_table(source.changelog_schema)
    widened_types = {INT: BIGINT, FloatType(): DoubleType()}

    def load_batch(batch: DataFrame, load: LoadId) -> None:
        current_registry = registry.refreshed()
        schemas = [
            to_spark_type(parse_schema(version.schema_json))
            for version in current_registry.versions(source.value_subject)
        ]
        fields = [field for schema in schemas for field in schema]
        target.add_columns(
            [
                StructField(
                    field.name, widened_types.get(field.dataType, field.dataType)
                )
                for field in fields
            ]
        )
        reader_schema = ReaderSchema(target.schema, base_reader_schema.accepts)
        decoded = codec.decode_subject(
            batch, current_registry, source.value_subject, reader_schema
        )
        reason = coalesce(
            "reason", concat(lit("wrong_type:"), "decoded.mistyped_field")
        )
        append_or_quarantine(
            decoded.withColumn("reason", reason),
            ["decoded.record.*"],
            target,
            quarantine,
            load,
        )

    return consumer.each_batch(messages, load_batch)


def ingest_deduplicated(
    streams: Sequence[DataFrame],
    registry: SchemaRegistry,
    source: SourceTable,
    consumer: Consumer,
    *,
    table: str,
) -> StreamingQuery:
    """Append change events to ``table``, deduplicating across ``streams``, which must have a ``payload`` column.

    Each batch is anti-joined against the target table, so duplicates are dropped however late they arrive.
    Only target rows within the batch's LSN range are read, which allows data skipping via Parquet statistics.
    """
    payloads = union_by_name(*(stream.select("payload") for stream in streams))
    target = open_table(payloads.sparkSession, table, source.changelog_schema)
    reader_schema = ReaderSchema.for_table(source.changelog_schema)

    def load_batch(batch: DataFrame, load: LoadId) -> None:
        changes = codec.decode_lenient(
            batch, registry.refreshed(), reader_schema, "payload"
        ).where(has_key_and_lsn(source))
        with cached(changes.distinct()) as incoming:
            min_lsn, max_lsn = incoming.agg(F.min(LSN), F.max(LSN)).first()
            existing = target.read().where(col(LSN).between(lit(min_lsn), lit(max_lsn)))
            existing = prefilter_by_batch_keys(existing, incoming, [*source.keys, LSN])
            join_conditions = [
                incoming[name].eqNullSafe(existing[name]) for name in incoming.columns
            ]
            target.append(incoming.join(existing, join_conditions, "left_anti"), load)

    return consumer.each_batch(payloads, load_batch)
