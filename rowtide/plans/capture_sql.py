"""DuckDB reference queries for the plans in ``capture``."""

from rowtide.plans.dataset_sql import ENVELOPES

_IMAGE = "id::INT AS id, first_name, last_name, email"
_BOTH_IMAGES = ", ".join(
    f"envelope.{image}.{name} AS {image}_{name}"
    for image in ("before", "after")
    for name in ("id", "first_name", "last_name", "email")
)
_DELETED = "CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted"
_METADATA = "source_ts_ms AS __source_ts_ms, op AS __op, lsn AS __lsn"

CDC_SNAPSHOT_READ = """
SELECT 'shop.sales.customers' AS topic, 'r' AS op, 1706487600000 AS ts_ms, 0::BIGINT AS lsn, * FROM source_customers"""

CDC_CHANGELOG_READ = f"""
SELECT record_no, record_key.id AS key_id, envelope.op AS op, envelope.source.lsn AS lsn, {_BOTH_IMAGES}
FROM change_envelopes WHERE envelope.op IN ('c', 'u', 'd')"""

CDC_DROP_TOMBSTONES = f"WITH {ENVELOPES} SELECT record_no, key_id, op, lsn FROM flat"

CDC_UNWRAP = "SELECT record_no, unnest(envelope.after) FROM change_envelopes WHERE envelope IS NOT NULL"

CDC_REWRITE_DELETES = (
    f"WITH {ENVELOPES} SELECT record_no, {_IMAGE}, {_DELETED} FROM flat"
)

CDC_ADD_METADATA = f"""
WITH {ENVELOPES}
SELECT record_no, {_IMAGE}, {_DELETED}, {_METADATA},
       table_name AS __table, tx_id AS __source_tx_id, capture_ts_ms AS __ts_ms
FROM flat"""

DROP_VALUE_FIELDS = (
    f"WITH {ENVELOPES} SELECT record_no, {_IMAGE}, {_METADATA} FROM flat"
)

CDC_ROUTE_TOPIC = f"WITH {ENVELOPES} SELECT record_no, topic FROM flat"

ENVELOPE_FLATTEN = f"""
WITH {ENVELOPES}
SELECT record_no, topic, id, first_name, last_name, email,
       op AS __op, source_ts_ms AS __source_ts_ms, lsn AS __lsn, {_DELETED}
FROM flat"""

ENVELOPE_VALIDATION = f"""
WITH {ENVELOPES}
SELECT record_no, 'no_key' AS rule_name FROM change_envelopes WHERE record_key.id IS NULL
UNION ALL SELECT record_no, 'bad_op' FROM flat WHERE op IS NULL OR op NOT IN ('r', 'c', 'u', 'd')
UNION ALL SELECT record_no, 'no_image' FROM flat WHERE id IS NULL
UNION ALL SELECT record_no, 'key_mismatch' FROM flat WHERE id <> key_id
UNION ALL SELECT record_no, 'no_topic' FROM flat WHERE topic IS NULL
UNION ALL SELECT record_no, 'no_lsn' FROM flat WHERE lsn IS NULL
UNION ALL SELECT record_no, 'no_time' FROM flat WHERE source_ts_ms IS NULL"""

# Assumes a 32-bit id is the only required field in the subject's latest schema version.
SOURCE_TO_WAREHOUSE = f"""
WITH {ENVELOPES}, published AS (
  SELECT *, 'r' AS __op, 1706487600000 AS __source_ts_ms, 0::BIGINT AS __lsn FROM source_customers
  UNION ALL
  SELECT id, first_name, last_name, email, op, source_ts_ms, lsn FROM flat WHERE topic = 'shop.sales.customers'
)
SELECT * FROM published WHERE id BETWEEN -2147483648 AND 2147483647"""
