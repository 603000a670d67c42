"""DuckDB reference queries for the plans in ``transport``."""

from rowtide.plans.dataset_sql import CUSTOMER_TOPICS, SAVED_OFFSETS, window_start_ms

_HEX = "lower(hex(msg_key)) AS key_hex, lower(hex(msg_value)) AS value_hex"

TOPIC_STREAM_READ = f"""
SELECT topic, partition_no, msg_offset, {_HEX}, msg_ts, ts_type
FROM topic_messages WHERE topic = 'shop.sales.customers'"""

TOPIC_START_POSITION = f"""
WITH {SAVED_OFFSETS}
SELECT topic, partition_no, msg_offset FROM topic_messages JOIN saved USING (topic, partition_no)
WHERE consumer_group = 'search_indexer'
QUALIFY saved_offset BETWEEN min(msg_offset) OVER (PARTITION BY topic, partition_no) AND msg_offset"""

PAYLOAD_STREAM_READ = """
SELECT message_id, topic, lower(hex(payload)) AS payload_hex, publish_ts
FROM bus_messages WHERE topic = 'shop.sales.customers'"""

DROP_TRANSPORT_METADATA = f"SELECT {_HEX} FROM topic_messages"

PROJECT_VALUE_ONLY = """
SELECT topic, lower(hex(msg_value)) AS payload_hex, msg_ts AS publish_ts
FROM topic_messages WHERE msg_value IS NOT NULL"""

TUMBLING_WINDOW_ASSIGN = f"""
SELECT topic, partition_no, msg_offset, {window_start_ms("msg_ts", 2000)} AS window_start_ms FROM topic_messages"""

TOPIC_RELAY = """
SELECT topic, lower(hex(msg_value)) AS payload_hex, msg_ts
FROM topic_messages WHERE topic = 'outlet.sales.customers' AND msg_value IS NOT NULL"""

RELAY_OFFSET_RECOVERY = f"""
WITH {SAVED_OFFSETS}, relays (consumer_group, policy) AS (
  VALUES ('audit_reader', 'latest'), ('bus_relay', 'earliest'), ('bus_relay', 'error'), ('warehouse_loader', 'error')
), offered AS (
  SELECT *, coalesce(saved_offset BETWEEN min(msg_offset) OVER p AND max(msg_offset) OVER p + 1, false) AS resumed
  FROM (FROM relays, topic_messages) LEFT JOIN saved USING (consumer_group, topic, partition_no)
  WHERE topic = 'shop.sales.customers' WINDOW p AS (PARTITION BY partition_no)
), refusing AS (
  SELECT DISTINCT consumer_group, policy FROM offered WHERE policy = 'error' AND NOT resumed
)
SELECT consumer_group, policy, false AS failed, lower(hex(msg_value)) AS payload_hex, msg_ts
FROM offered ANTI JOIN refusing USING (consumer_group, policy)
WHERE msg_value IS NOT NULL AND CASE WHEN resumed THEN msg_offset >= saved_offset ELSE policy = 'earliest' END
UNION ALL SELECT *, true, NULL, NULL FROM refusing"""

CONSUMERS_RESUME_INDEPENDENTLY = f"""
WITH {SAVED_OFFSETS}, offered AS (
  SELECT unnest(['warehouse_loader', 'search_indexer']) AS consumer_group, *
  FROM topic_messages WHERE topic = 'shop.sales.customers'
)
SELECT consumer_group, partition_no, msg_offset, lower(hex(msg_value)) AS value_hex
FROM offered LEFT JOIN saved USING (consumer_group, topic, partition_no)
WHERE saved_offset IS NULL OR msg_offset >= saved_offset"""

TOPIC_START_POSITIONS = f"""
WITH {SAVED_OFFSETS}, extents AS (
  SELECT topic, partition_no, min(msg_offset) AS low, max(msg_offset) + 1 AS high FROM topic_messages GROUP BY ALL
), choices AS (
  SELECT *, unnest(['earliest', 'latest', 'error']) AS policy, saved_offset BETWEEN low AND high AS resumed
  FROM (SELECT DISTINCT consumer_group, topic FROM consumer_commits)
  JOIN extents USING (topic) LEFT JOIN saved USING (consumer_group, topic, partition_no)
), starts AS (
  SELECT consumer_group, topic, partition_no, policy, saved_offset,
         CASE WHEN resumed THEN 'resumed' WHEN policy = 'error' THEN 'failed' ELSE 'reset' END AS outcome,
         CASE WHEN resumed THEN saved_offset WHEN policy = 'earliest' THEN low WHEN policy = 'latest' THEN high END
           AS start_offset
  FROM choices
)
SELECT *, CASE WHEN outcome <> 'failed' THEN (
  SELECT count(*) FROM topic_messages m
  WHERE m.topic = s.topic AND m.partition_no = s.partition_no AND m.msg_offset >= s.start_offset
) END AS messages_to_read
FROM starts s"""

CONSUMER_LAG = """
WITH reached AS (
  SELECT topic, partition_no, msg_ts,
         max(max(msg_offset)) OVER (PARTITION BY topic, partition_no ORDER BY msg_ts) + 1 AS end_offset
  FROM topic_messages WHERE msg_ts IS NOT NULL GROUP BY topic, partition_no, msg_ts
)
SELECT commit_no, consumer_group, c.topic, c.partition_no, next_offset, end_offset,
       CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS lag_offsets,
       coalesce(next_offset < lag(next_offset) OVER (
         PARTITION BY consumer_group, c.topic, c.partition_no ORDER BY commit_no), false) AS rewound
FROM consumer_commits c
ASOF LEFT JOIN reached r ON c.topic = r.topic AND c.partition_no = r.partition_no AND c.commit_ts >= r.msg_ts"""

TOPIC_ARCHIVE = """
SELECT topic, partition_no, coalesce(strftime(make_timestamp(epoch_us(msg_ts)), '%Y-%m-%d'), 'none') AS msg_day,
       count(*) AS messages, count(*) - count(msg_value) AS tombstones,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_messages GROUP BY ALL"""

TOPIC_LOG_COMPACTION = f"""
SELECT topic, partition_no, msg_offset, {_HEX}, msg_ts FROM topic_messages WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_no, msg_key) AND msg_value IS NOT NULL"""

TOPIC_OFFSET_GAPS = """
SELECT topic, partition_no, lag(msg_offset) OVER w + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - lag(msg_offset) OVER w - 1 AS missing, lag(msg_ts) OVER w AS ts_before, msg_ts AS ts_after
FROM topic_messages WINDOW w AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0"""

PARTITION_SKEW_REPORT = """
WITH loads AS (
  SELECT topic, partition_no, count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys,
         sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT AS total_bytes
  FROM topic_messages GROUP BY ALL
), top_keys AS (
  SELECT topic, partition_no, msg_key, count(*) AS key_messages
  FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, partition_no, msg_key
  QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY count(*) DESC, msg_key) = 1
)
SELECT topic, partition_no, messages, total_bytes, messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio,
       distinct_keys, lower(hex(msg_key)) AS top_key_hex, coalesce(key_messages, 0) AS top_key_messages
FROM loads LEFT JOIN top_keys USING (topic, partition_no)"""

RELAY_RECONCILIATION = f"""
WITH sent AS (
  SELECT topic, msg_value AS payload, count(*) AS n, min(msg_ts) AS ts
  FROM topic_messages WHERE msg_value IS NOT NULL GROUP BY ALL
), published AS (
  SELECT topic, payload, count(DISTINCT message_id) AS n, min(publish_ts) AS ts
  FROM bus_messages WHERE payload IS NOT NULL GROUP BY ALL
), paired AS (
  SELECT topic, coalesce(sent.n, 0) AS t, coalesce(published.n, 0) AS b, coalesce(sent.ts, published.ts) AS ts
  FROM sent FULL JOIN published USING (topic, payload)
)
SELECT topic, coalesce({window_start_ms("ts", 60_000)}, -1) AS minute_start_ms,
       count(*) FILTER (b = t) AS matched, count(*) FILTER (b = 0) AS topic_only, count(*) FILTER (t = 0) AS bus_only,
       count(*) FILTER (b > 0 AND b < t) AS fewer_on_bus, count(*) FILTER (t > 0 AND b > t) AS more_on_bus
FROM paired WHERE topic IN {CUSTOMER_TOPICS} GROUP BY ALL"""
