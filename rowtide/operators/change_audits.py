"""Audits of the before/after images, transactions and timestamps in CDC envelopes.

Every function takes the output of ``well_formed_changes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from rowtide.functions.columns import differing_field_names, floor_to
from rowtide.model import DELETE, HOUR_MS, INSERT, SNAPSHOT, UPDATE
from rowtide.operators.skew import (
    KeyOrder,
    greatest_per_key,
    key_total,
    first_row_per_key,
    previous,
    sum_before,
)
from rowtide.storage import materialize


def deduplicate_resends(
    changes: DataFrame, key: str = "id", sent_order: str = "record_no"
) -> DataFrame:
    """Deduplicate changes, keeping the most recently sent record of each."""
    return greatest_per_key(changes, [key, "lsn", "topic"], [sent_order])


def column_changes(
    changes: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    updates = deduplicate_resends(changes, key).where(
        (col("op") == UPDATE) & isnotnull("before")
    )
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            col("before")[name].cast("string").alias("old_value"),
            col("after")[name].cast("string").alias("new_value"),
        )
        for name in columns
    ]
    unpivoted = updates.select(
        "topic", key, "lsn", inline(array(*value_pairs)), "source_ts_ms", "tx_id"
    )
    return unpivoted.where("NOT (old_value <=> new_value)")


def find_before_image_mismatches(
    changes: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Find updates whose before image differs from the previous after image, indicating a missing change."""
    window = KeyOrder.fit(changes, [key, "topic"], ["lsn"])
    lagged = window.scan(
        window.greatest_per_place(changes, ["record_no"]),
        last=previous(struct("lsn", "op", "after")),
    )
    updates = lagged.where(
        (col("op") == UPDATE) & isnotnull("before") & (col("last.op") != DELETE)
    )
    differing_fields = differing_field_names("before", "last.after", columns).alias(
        "differing"
    )
    diffs = updates.select(
        "topic", key, "lsn", col("last.lsn").alias("previous_lsn"), differing_fields
    )
    return diffs.where("differing <> ''")


def summarize_transactions(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return the change counts, LSN range and commit time of each source transaction."""
    ops_by_alias = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
    return (
        deduplicate_resends(changes, key)
        .where("tx_id IS NOT NULL")
        .groupBy("server", "tx_id")
        .agg(
            count("*").alias("changes"),
            *(
                count_if(col("op") == op).alias(name)
                for name, op in ops_by_alias.items()
            ),
            count_distinct("topic", key).alias("rows_touched"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("source_ts_ms").alias("commit_ts_ms"),
        )
    )


def compute_capture_latency(
    changes: DataFrame, slow_threshold_ms: int = 2000, key: str = "id"
) -> DataFrame:
    """Compute exact percentiles of the latency from a change to its first capture, per table and hour."""
    timestamped = changes.where(col("op") != SNAPSHOT).dropna(
        subset=["source_ts_ms", "capture_ts_ms"]
    )
    first_captures = first_row_per_key(
        timestamped, [key, "lsn", "topic"], ["record_no"]
    ).select(
        "topic",
        floor_to("source_ts_ms", HOUR_MS).alias("hour_start_ms"),
        (col("capture_ts_ms") - col("source_ts_ms")).alias("latency"),
    )
    group_cols = ["topic", "hour_start_ms"]
    histogram = materialize(first_captures.groupBy(*group_cols, "latency").count())
    window = KeyOrder.fit(histogram, group_cols, ["latency"])
    cumulative = window.scan(
        histogram, below=sum_before("count"), total=key_total("count")
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("changes"),
        *(
            expr(
                f"min(IF(100 * (below + count) >= {p} * total, latency, NULL)) AS p{p}_ms"
            )
            for p in (50, 99)
        ),
        F.max("latency").alias("max_ms"),
        expr(f"sum(IF(latency > {slow_threshold_ms:d}, count, 0)) AS slow"),
    )
