"""Dead-letter queue for messages that fail to decode, with replay once their schema is registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from rowtide.functions.wire import ReaderSchema
from rowtide.model import BIGINT, DELIVERY_ID, DELIVERY_SCHEMA, STRING, struct_of
from rowtide.operators.codec import decode
from rowtide.operators.topics import require_message_id
from rowtide.sinks.append_table import open_table
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sources.registry import SchemaRegistry
from rowtide.storage import cached


class DeadLetterQueue:
    """Loads bus messages into ``table`` and stores those that fail to decode at ``path``.

    Each entry tracks its ``first_error`` and its most recent one, ``final_error``. On recovery, the final error and
    payload are cleared, and the entry stores the decoded ``record`` and the queue version it was recovered in.
    """

    def __init__(self, spark: SparkSession, path: str, table: str, columns: StructType):
        self._reader = ReaderSchema.for_table(columns)
        self.table = open_table(spark, table, columns)
        entry_schema = struct_of(
            DELIVERY_SCHEMA,
            first_error=STRING,
            final_error=STRING,
            record=columns,
            recovered_in=BIGINT,
        )
        self.entries = VersionedTable(spark, path, entry_schema, DELIVERY_ID)

    def load(
        self,
        deliveries_df: DataFrame,
        registry: SchemaRegistry,
        load_id: LoadId | None = None,
    ) -> None:
        """Deduplicate messages, dead-letter those that fail to decode, and append the rest to the table.

        A previously dead-lettered message is left to ``replay``, even if it decodes on redelivery.
        """
        messages_df = (
            require_message_id(deliveries_df).where("payload IS NOT NULL").distinct()
        )
        entries_df = self._entries(
            decode(messages_df, registry, self._reader, "payload")
        )
        with cached(
            entries_df.withColumn("first_error", col("final_error")).drop("decoded")
        ) as results_df:
            self.entries.merge(
                self._never_parked(results_df.where("final_error IS NOT NULL")), load_id
            )
            self.table.append(
                self._never_parked(results_df.where("final_error IS NULL")).select(
                    "record.*"
                ),
                load_id,
            )

    def parked(self) -> DataFrame:
        return self.entries.read().where("final_error IS NOT NULL")

    def replay(self, registry: SchemaRegistry) -> None:
        """Retry the messages whose schema was unknown, and append those that now decode.

        Results are committed before rows are appended. If a replay fails in between, the next one appends the rows.
        """
        retryable_df = self.parked().where("final_error = 'unknown_schema'")
        self.entries.merge(
            self._entries(decode(retryable_df, registry, self._reader, "payload"))
        )
        recovered_df = self.entries.read().where("recovered_in IS NOT NULL")
        for (version,) in recovered_df.select("recovered_in").distinct().collect():
            records_df = recovered_df.where(col("recovered_in") == version).select(
                "record.*"
            )
            self.table.append(records_df, LoadId(self.entries.identity, version))

    def _never_parked(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.join(
            self.entries.read_for(messages_df), DELIVERY_ID, "left_anti"
        )

    def _entries(self, decoded_df: DataFrame) -> DataFrame:
        has_error = isnotnull("decoded.error")
        entry_columns = {
            "payload": when(has_error, col("payload")),
            "final_error": col("decoded.error"),
            "record": col("decoded.record"),
            "recovered_in": when(~has_error, self.entries.version + 1),
        }
        return decoded_df.withColumns(entry_columns)
