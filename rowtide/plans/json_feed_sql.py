"""DuckDB reference queries for the plans in ``json_feed``."""

from rowtide.plans.dataset_sql import JSON_LINES

_CUSTOMERS = "'depot.sales.customers'"
_ORDERS = "'depot.sales.orders'"
_ADDRESSES = "'depot.sales.addresses'"

ENVELOPE_JSON_READ = f"""
WITH {JSON_LINES}
SELECT line_no,
       CASE WHEN id IS NOT NULL THEN 'change' WHEN json_type(doc) = 'NULL' THEN 'tombstone' ELSE 'bad' END AS status,
       topic, op, lsn, source_ts_ms, capture_ts_ms, id, first_name, last_name, email
FROM documents LEFT JOIN line_changes USING (line_no)"""

MULTI_TABLE_INGEST = f"""
WITH {JSON_LINES}
SELECT line_no, topic, id, op AS __op, source_ts_ms AS __source_ts_ms, lsn AS __lsn,
       CASE WHEN topic = {_CUSTOMERS} THEN email END AS email,
       CASE WHEN topic <> {_CUSTOMERS} THEN customer_id END AS customer_id,
       CASE WHEN topic = {_ORDERS} THEN status END AS status,
       CASE WHEN topic = {_ORDERS} THEN total_cents END AS total_cents,
       CASE WHEN topic = {_ADDRESSES} THEN town END AS town,
       CASE WHEN topic = {_ADDRESSES} THEN postal_code END AS postal_code
FROM line_changes WHERE topic IN ({_CUSTOMERS}, {_ORDERS}, {_ADDRESSES})"""

ENVELOPE_FIELD_CENSUS = f"""
WITH {JSON_LINES}
SELECT topic, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(field.type) END AS json_type,
       count(*) AS lines, min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM line_changes, LATERAL json_each(image) AS field GROUP BY ALL"""

MULTI_TABLE_REPLICAS = f"""
WITH {JSON_LINES}
SELECT topic, id, lsn, source_ts_ms, email, customer_id, status, total_cents, town FROM deciding WHERE op <> 'd'"""

ORDERS_CUSTOMER_AS_OF = f"""
WITH {JSON_LINES}, once AS (
  SELECT * FROM line_changes QUALIFY line_no = max(line_no) OVER (PARTITION BY topic, id, lsn)
)
SELECT o.id AS order_id, o.lsn AS order_lsn, o.op, o.customer_id, o.total_cents, c.lsn AS customer_lsn,
       CASE WHEN c.op IS NULL THEN 'unknown' WHEN c.op = 'd' THEN 'deleted' ELSE 'alive' END AS customer_state,
       CASE WHEN c.op <> 'd' THEN c.last_name END AS last_name, CASE WHEN c.op <> 'd' THEN c.email END AS email
FROM (SELECT * FROM once WHERE topic = {_ORDERS}) o
ASOF LEFT JOIN (SELECT * FROM once WHERE topic = {_CUSTOMERS}) c ON o.customer_id = c.id AND o.lsn >= c.lsn"""

ORPHAN_ROWS = f"""
WITH {JSON_LINES}
SELECT r.topic, r.id, r.customer_id, r.lsn,
       CASE WHEN c.op = 'd' THEN 'deleted' ELSE 'never_seen' END AS reason, c.lsn AS deleted_lsn
FROM deciding r LEFT JOIN deciding c ON c.topic = {_CUSTOMERS} AND c.id = r.customer_id
WHERE r.topic IN ({_ORDERS}, {_ADDRESSES}) AND r.op <> 'd' AND r.customer_id IS NOT NULL
  AND (c.op IS NULL OR c.op = 'd')"""

STREAM_ORDER_CUSTOMER_VIEW = f"""
WITH {JSON_LINES}
SELECT o.id AS order_id, o.customer_id, o.status, o.total_cents,
       c.id IS NOT NULL AS customer_found, c.last_name, c.email
FROM deciding o LEFT JOIN deciding c ON c.topic = {_CUSTOMERS} AND c.op <> 'd' AND c.id = o.customer_id
WHERE o.topic = {_ORDERS} AND o.op <> 'd'"""
