"""Consumer offsets, start positions and lag per topic partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from rowtide.functions.columns import column
from rowtide.functions.frames import union_by_name
from rowtide.model import PARTITION_KEY
from rowtide.operators.skew import (
    KeyOrder,
    broadcast_if_small,
    following,
    max_before,
    previous,
    sum_before,
)
from rowtide.storage import materialize

GROUP_PARTITION_KEY = ["consumer_group", *PARTITION_KEY]


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's log end offset (the next offset to be written) as ``next_offset``."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's stored offset range, from ``first`` (inclusive) to ``end`` (exclusive)."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("first"), (F.max("msg_offset") + 1).alias("end")
    )


def is_resumable(saved_offset_col: str) -> Column:
    """Check that the saved offset is non-null and within its partition's ``offset_ranges``, including ``end``."""
    return col(saved_offset_col).between(col("first"), col("end")).eqNullSafe(True)


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per consumer group and partition, even if an earlier one was higher."""
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(
        max_by("next_offset", "commit_no").alias("next_offset")
    )


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or above their partition's ``next_offset``. Partitions without an offset are kept in full."""
    joined = messages.join(
        broadcast_if_small(offsets.select(*PARTITION_KEY, "next_offset")),
        PARTITION_KEY,
        "left",
    )
    return joined.where("next_offset IS NULL OR msg_offset >= next_offset").select(
        messages.columns
    )


def build_offset_bitmaps(
    messages: DataFrame, *extra_aggs: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Encode stored offsets as bitmaps. Each row packs up to 64 offsets into ``bits``, indexed by ``word``."""
    by_word = messages.groupBy(
        *PARTITION_KEY, *per, bitmap_word_index("msg_offset").alias("word")
    )
    return by_word.agg(
        expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits"), *extra_aggs
    )


def bitmap_word_index(offset: Column | str) -> Column:
    return shiftright(offset, 6)


def count_offsets_below(
    offset: Column | str, word: Column | str = "word", bits: Column | str = "bits"
) -> Column:
    """Count the offsets in a bitmap word that are less than ``offset``."""
    word = column(word)
    bits = column(bits)
    offset_word = bitmap_word_index(offset)
    upper_mask = call_function(
        "shiftleft", lit(-1).cast("bigint"), column(offset).bitwiseAND(63).cast("int")
    )
    lower_bits = when(word < offset_word, bits).when(
        word == offset_word, bits.bitwiseAND(bitwise_not(upper_mask))
    )
    return coalesce(bit_count(lower_bits), lit(0))


def start_positions(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the start offset and message backlog per consumer group, subscribed partition and offset reset policy.

    A group resumes from its saved offset if that is within the partition's range. Otherwise "earliest" resets
    to the first offset, "latest" resets to the end offset, and "error" fails.
    """
    bitmaps = materialize(
        build_offset_bitmaps(
            messages,
            F.min("msg_offset").alias("low"),
            F.max("msg_offset").alias("high"),
        )
    )
    partition_stats = bitmaps.groupBy(*PARTITION_KEY).agg(
        F.min("low").alias("first"),
        (F.max("high") + 1).alias("end"),
        F.sum(bit_count("bits")).alias("stored"),
    )
    saved_offsets = committed_offsets(commits).withColumnRenamed(
        "next_offset", "saved_offset"
    )
    subscriptions = commits.select("consumer_group", "topic").distinct()
    joined = subscriptions.join(partition_stats, "topic").join(
        _count_consumed_messages(saved_offsets, bitmaps), GROUP_PARTITION_KEY, "left"
    )

    policy = col("policy")
    can_resume = is_resumable("saved_offset")
    is_earliest = policy == "earliest"
    is_latest = policy == "latest"
    start_offset = (
        when(can_resume, col("saved_offset"))
        .when(is_earliest, col("first"))
        .when(is_latest, col("end"))
    )
    backlog = (
        when(can_resume, col("stored") - col("passed"))
        .when(is_earliest, col("stored"))
        .when(is_latest, 0)
    )
    return joined.withColumn(
        "policy", explode(lit(["earliest", "latest", "error"]))
    ).select(
        *GROUP_PARTITION_KEY,
        "policy",
        "saved_offset",
        when(can_resume, "resumed")
        .when(is_earliest | is_latest, "reset")
        .otherwise("failed")
        .alias("outcome"),
        start_offset.alias("start_offset"),
        backlog.alias("messages_to_read"),
    )


def _count_consumed_messages(saved_offsets: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``passed``, the number of stored messages below each saved offset."""
    probes = saved_offsets.withColumns(
        {"word": bitmap_word_index("saved_offset"), "is_word": lit(False)}
    )
    combined = union_by_name(
        probes,
        bitmaps.select(*PARTITION_KEY, "word", "bits", lit(True).alias("is_word")),
    )
    scanned = KeyOrder.fit(combined, PARTITION_KEY, ["word", "is_word"]).scan(
        combined,
        in_earlier_words=sum_before(bit_count("bits")),
        next_word=following(when(col("is_word"), struct("word", "bits"))),
    )
    consumed_count = col("in_earlier_words") + count_offsets_below(
        "saved_offset", "next_word.word", "next_word.bits"
    )
    return scanned.where("NOT is_word").select(
        *GROUP_PARTITION_KEY, "saved_offset", consumed_count.alias("passed")
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each commit with the partition's end offset at commit time, the consumer lag and a ``rewound`` flag."""
    with_previous = KeyOrder.fit(commits, GROUP_PARTITION_KEY, ["commit_no"]).scan(
        commits, earlier=previous("next_offset")
    )
    commit_events = with_previous.selectExpr(
        *GROUP_PARTITION_KEY,
        "commit_no",
        "next_offset",
        "commit_ts AS moment",
        "coalesce(next_offset < earlier, false) AS rewound",
    )
    # A null commit_no sorts first, so a commit's end offset includes messages with the same timestamp.
    message_events = messages.where("msg_ts IS NOT NULL").selectExpr(
        *PARTITION_KEY, "msg_ts AS moment", "bigint(NULL) AS commit_no", "msg_offset"
    )
    order_cols = ["moment", "commit_no"]
    max_offsets = message_events.groupBy(*PARTITION_KEY, *order_cols).agg(
        F.max("msg_offset").alias("msg_offset")
    )
    window = KeyOrder.fit(
        union_by_name(commit_events, message_events), PARTITION_KEY, order_cols
    )
    scanned = window.scan(
        union_by_name(commit_events, max_offsets), last_offset=max_before("msg_offset")
    )
    return scanned.where("commit_no IS NOT NULL").selectExpr(
        "commit_no",
        *GROUP_PARTITION_KEY,
        "next_offset",
        "last_offset + 1 AS end_offset",
        "IF(last_offset < next_offset, 0, last_offset + 1 - next_offset) AS lag_offsets",
        "rewound",
    )
