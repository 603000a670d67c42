"""DuckDB reference queries for the plans in ``live`` that can be checked without decoding Avro payloads."""

from rowtide.plans.dataset_sql import (
    CHANGES,
    CUSTOMER_TOPICS,
    ENVELOPES,
    window_start_ms,
)

STREAM_UPSERT_REPLICA = f"""
WITH {ENVELOPES}, newest AS (
  SELECT * FROM captured WHERE topic = 'shop.sales.customers' QUALIFY lsn = max(lsn) OVER (PARTITION BY id)
)
SELECT id, first_name, last_name, email, lsn FROM newest WHERE op <> 'd'
UNION ALL SELECT *, NULL FROM source_customers ANTI JOIN newest USING (id)"""

STREAM_HISTORY_TABLE = f"""
WITH {ENVELOPES}
SELECT topic, id, lsn AS from_lsn, first_name, last_name, email,
       lead(lsn) OVER w AS to_lsn, lead(op) OVER w AS closed_by
FROM captured WINDOW w AS (PARTITION BY topic, id ORDER BY lsn) QUALIFY op <> 'd'"""

STREAM_DOMAIN_COUNTS = f"""
WITH {CHANGES}
SELECT CASE WHEN contains(email, '@') THEN translate(trim(string_split(email, '@')[-1], ' '),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE '' END AS email_domain,
       count(*) AS customers
FROM replica GROUP BY ALL"""

STREAM_EDIT_SESSIONS = """
WITH writes AS (
  SELECT *, __source_ts_ms - lag(__source_ts_ms) OVER (PARTITION BY id ORDER BY __source_ts_ms) > 1800000 AS opens
  FROM customer_changelog WHERE id IS NOT NULL AND __source_ts_ms IS NOT NULL AND __op IN ('c', 'u', 'd')
), numbered AS (
  SELECT *, sum(coalesce(opens::INT, 0)) OVER (PARTITION BY id ORDER BY __source_ts_ms) AS session_no FROM writes
)
SELECT id, min(__source_ts_ms) AS start_ms, max(__source_ts_ms) AS end_ms, count(*) AS row_count,
       count(*) FILTER (__op = 'd') AS deletes, max(__lsn) AS last_lsn
FROM numbered GROUP BY id, session_no"""

STREAM_HOT_KEYS_SLIDING = f"""
WITH placed AS (
  SELECT topic, msg_key, {window_start_ms("msg_ts", 10_000)} - 10000 * unnest(range(6)) AS window_start_ms
  FROM topic_messages WHERE msg_key IS NOT NULL AND msg_ts IS NOT NULL
)
SELECT topic, window_start_ms, lower(hex(msg_key)) AS key_hex, count(*) AS key_messages,
       (sum(count(*)) OVER (PARTITION BY topic, window_start_ms))::BIGINT AS window_messages
FROM placed GROUP BY topic, window_start_ms, msg_key
QUALIFY key_messages >= 3 AND 20 * key_messages >= window_messages"""

STREAM_RELAY_MATCH = f"""
SELECT m.topic, partition_no, msg_offset, count(DISTINCT message_id) AS publishes,
       min(epoch_us(publish_ts) - epoch_us(msg_ts)) // 1000 AS delay_ms
FROM topic_messages m LEFT JOIN bus_messages b
  ON b.topic = m.topic AND payload = msg_value AND epoch_us(publish_ts) - epoch_us(msg_ts) BETWEEN 0 AND 60000000
WHERE m.topic IN {CUSTOMER_TOPICS} AND msg_value IS NOT NULL AND msg_ts IS NOT NULL GROUP BY ALL"""
