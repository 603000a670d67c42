"""DuckDB reference queries for the plans in ``decoding`` that can be checked without decoding Avro payloads."""

TOPIC_RESOLVE_SCHEMA = """
WITH sides AS (
  SELECT topic, 'key' AS side, msg_key AS bytes, msg_ts FROM topic_messages
  UNION ALL SELECT topic, 'value', msg_value, msg_ts FROM topic_messages
), named AS (
  SELECT *, ('0x' || substr(hex(bytes), 3, 8))::BIGINT AS schema_id
  FROM sides WHERE octet_length(bytes) >= 5 AND hex(bytes) LIKE '00%'
), versions AS (
  SELECT *, version_no = max(version_no) OVER (PARTITION BY subject) AS is_latest FROM schema_versions
)
SELECT topic, side, schema_id, subject, version_no, is_latest, count(*) AS messages,
       sum(octet_length(bytes))::BIGINT AS total_bytes, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM named LEFT JOIN versions USING (schema_id) GROUP BY ALL"""
