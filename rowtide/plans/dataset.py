"""The input dataset for the plans and its source table definitions.

The data directory contains a ``<name>.parquet`` file or directory for each name in ``SCHEMAS`` and ``TRADE_KEYS``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType

from rowtide import model
from rowtide.functions.wire import ReaderSchema
from rowtide.model import BIGINT, BOOLEAN, INT, STRING, SourceTable, struct_of
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sources.files import stream_parquet
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.topics import BusTopic, FileTopic
from rowtide.storage import new_work_dir
from rowtide.streaming.consumer import Consumer


def epoch_ms(utc_time: str) -> int:
    return int(datetime.fromisoformat(utc_time).replace(tzinfo=UTC).timestamp() * 1000)


PERSON = struct_of(first_name=STRING, last_name=STRING, email=STRING)
CUSTOMER_ROW = struct_of(struct_of(id=BIGINT), PERSON)
CUSTOMERS = SourceTable(
    "shop.sales.customers", CUSTOMER_ROW, ints=("id",), precedence=("email",)
)
OUTLET_CUSTOMERS = replace(CUSTOMERS, topic="outlet.sales.customers")
CUSTOMER_TOPICS = [CUSTOMERS.topic, OUTLET_CUSTOMERS.topic]

CHANGELOG_COLUMNS = ReaderSchema.for_table(CUSTOMERS.changelog_schema)
STRICT_CHANGELOG_COLUMNS = ReaderSchema.exact(
    CUSTOMERS.changelog_schema, CUSTOMERS.ints
)

# Timestamp of the source_customers snapshot and the LSN assigned to it.
SNAPSHOT_MS = epoch_ms("2024-01-29 00:20")
SNAPSHOT_LSN = 0

# The tables in the JSON feed.
DEPOT_CUSTOMERS = replace(CUSTOMERS, topic="depot.sales.customers")
DEPOT_ORDERS = SourceTable(
    "depot.sales.orders",
    struct_of(
        id=BIGINT,
        customer_id=BIGINT,
        status=STRING,
        total_cents=BIGINT,
        placed_on=BIGINT,
        gift=BOOLEAN,
        weight_kg=DoubleType(),
        tags=ArrayType(STRING),
        coupon=STRING,
    ),
)
DEPOT_ADDRESSES = SourceTable(
    "depot.sales.addresses",
    struct_of(
        id=BIGINT,
        customer_id=BIGINT,
        town=STRING,
        postal_code=STRING,
        spot=struct_of(x=BIGINT, y=BIGINT),
    ),
)
DEPOT_TABLES = [DEPOT_CUSTOMERS, DEPOT_ORDERS, DEPOT_ADDRESSES]

# Primary keys of the trade database tables. Their schemas are inferred from the Parquet files.
TRADE_KEYS = {
    "region": "r_regionkey",
    "nation": "n_nationkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "part": "p_partkey",
    "orders": "o_orderkey",
    "lineitem": ("l_orderkey", "l_linenumber"),
}

SCHEMAS = {
    "source_customers": CUSTOMERS.row,
    "change_envelopes": model.envelope_record_schema(
        struct_of(id=INT), struct_of(struct_of(id=INT), PERSON)
    ),
    "envelope_lines": model.LINE_SCHEMA,
    "schema_versions": model.REGISTRY_SCHEMA,
    "topic_messages": model.MESSAGE_SCHEMA,
    "consumer_commits": model.COMMIT_SCHEMA,
    "bus_messages": model.DELIVERY_SCHEMA,
    "customer_changelog": CUSTOMERS.changelog_schema,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a data directory as batches, streams or topics with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])

    def trade_table(self, name: str) -> tuple[SourceTable, DataFrame]:
        df = self.spark.read.parquet(self.path(name))
        return SourceTable(f"trade.sales.{name}", df.schema, TRADE_KEYS[name]), df

    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.at(self.spark, self.path("schema_versions"))

    def messages(self, *topics: str) -> DataFrame:
        """Read the stored messages for the given keyed topics, or for all topics if none are given."""
        messages = self.read("topic_messages")
        return messages.where(col("topic").isin(*topics)) if topics else messages

    def topic(self, name: str | None = None) -> FileTopic:
        return FileTopic(self.spark, self.path("topic_messages"), name)

    def bus(self, name: str | None = None) -> BusTopic:
        return BusTopic(self.spark, self.path("bus_messages"), name)


def read_customer_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("customer_changelog")


class PlanRun:
    """A new shared working directory for the outputs and checkpoints of a single plan run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def consumer(self, name: str = "main") -> Consumer:
        return Consumer(name, self.path("consumers"))

    def appended(self, name: str) -> DataFrame:
        return AppendTable(self.spark, self.path(name)).read()

    def current(self, name: str) -> DataFrame:
        return VersionedTable(self.spark, self.path(name)).read()
