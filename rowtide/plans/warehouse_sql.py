"""DuckDB reference queries for the plans in ``warehouse`` that do not require Avro decoding."""

from rowtide.plans.dataset_sql import CHANGES, ENVELOPES

CURRENT_STATE = f"WITH {CHANGES} SELECT * FROM replica"

SOFT_DELETE_REPLICA = f"""
WITH {CHANGES}, known AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY __op IS DISTINCT FROM 'd' DESC, __lsn DESC) = 1
), newest AS (
  SELECT id, __op IS NOT DISTINCT FROM 'd' AS deleted, __lsn AS last_lsn, __source_ts_ms AS last_ts_ms,
         count(*) FILTER (__op = 'd') OVER (PARTITION BY id) AS times_deleted
  FROM changes QUALIFY __lsn = max(__lsn) OVER (PARTITION BY id)
)
SELECT id, first_name, last_name, email, deleted, last_lsn, last_ts_ms, times_deleted
FROM known JOIN newest USING (id)"""

STATE_AS_OF_TIME = f"""
WITH {CHANGES}
SELECT * FROM changes WHERE __source_ts_ms <= 1705708800000
QUALIFY __lsn = max(__lsn) OVER (PARTITION BY id) AND __op IS DISTINCT FROM 'd'"""

NET_CHANGES_BETWEEN = f"""
WITH {CHANGES}, earlier AS (
  SELECT * FROM changes WHERE __source_ts_ms < 1705363200000
  QUALIFY __lsn = max(__lsn) OVER (PARTITION BY id) AND __op IS DISTINCT FROM 'd'
), later AS (
  SELECT * FROM changes WHERE __source_ts_ms < 1705968000000
  QUALIFY __lsn = max(__lsn) OVER (PARTITION BY id) AND __op IS DISTINCT FROM 'd'
)
SELECT id, CASE WHEN e.id IS NULL THEN 'insert' WHEN l.id IS NULL THEN 'delete' ELSE 'update' END AS net_op,
       e.first_name AS old_first_name, e.last_name AS old_last_name, e.email AS old_email,
       l.first_name AS new_first_name, l.last_name AS new_last_name, l.email AS new_email
FROM earlier e FULL JOIN later l USING (id)
WHERE (e.id, e.first_name, e.last_name, e.email) IS DISTINCT FROM (l.id, l.first_name, l.last_name, l.email)"""

ROW_HISTORY_INTERVALS = f"""
WITH {CHANGES}, turns AS (
  SELECT * FROM changes WINDOW w AS (PARTITION BY id ORDER BY __lsn)
  QUALIFY __op = 'd' OR lag(__lsn) OVER w IS NULL OR lag(__op) OVER w = 'd'
       OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w
       OR email IS DISTINCT FROM lag(email) OVER w
)
SELECT id, __lsn AS from_lsn, count(*) FILTER (__op IS DISTINCT FROM 'd') OVER by_lsn AS version_no,
       first_name, last_name, email, __source_ts_ms AS from_ts_ms, lead(__lsn) OVER by_lsn AS to_lsn,
       lead(__source_ts_ms) OVER by_lsn AS to_ts_ms, lead(__lsn) OVER by_lsn IS NULL AS is_current
FROM turns WINDOW by_lsn AS (PARTITION BY id ORDER BY __lsn)
QUALIFY __op IS DISTINCT FROM 'd'"""

REBUILD_BEFORE_IMAGES = f"""
WITH {CHANGES}, outcomes AS (
  SELECT id, __lsn, __op,
         CASE WHEN __op IS DISTINCT FROM 'd' THEN first_name END AS after_first_name,
         CASE WHEN __op IS DISTINCT FROM 'd' THEN last_name END AS after_last_name,
         CASE WHEN __op IS DISTINCT FROM 'd' THEN email END AS after_email
  FROM changes
)
SELECT id, __lsn, __op, lag(__lsn) OVER w AS previous_lsn, lag(after_first_name) OVER w AS before_first_name,
       lag(after_last_name) OVER w AS before_last_name, lag(after_email) OVER w AS before_email,
       after_first_name, after_last_name, after_email
FROM outcomes WINDOW w AS (PARTITION BY id ORDER BY __lsn)"""

CHANGELOG_KEY_SAMPLE = """
SELECT * FROM customer_changelog WHERE ('0x' || substr(sha256(id::VARCHAR), 1, 8))::BIGINT % 20 = 0"""

CHANGELOG_DEDUPE = f"""
WITH {CHANGES}, counts AS (
  SELECT id, __lsn, count(*) AS copies,
         count(DISTINCT (first_name, last_name, email, __op, __source_ts_ms)) AS variants
  FROM customer_changelog GROUP BY ALL
)
SELECT changes.*, copies, variants FROM changes JOIN counts USING (id, __lsn)"""

CHANGELOG_RETENTION_COMPACTION = f"""
WITH {CHANGES}, marked AS (
  SELECT *, coalesce(__lsn <= (SELECT max(__lsn) FROM changes WHERE __source_ts_ms < 1705795200000), false) AS is_old
  FROM changes
)
SELECT * EXCLUDE (is_old) FROM marked
QUALIFY NOT is_old OR (__lsn = max(__lsn) OVER (PARTITION BY id, is_old) AND __op IS DISTINCT FROM 'd')"""

ERASE_DELETED_CUSTOMERS = """
WITH gone AS (
  SELECT id FROM customer_changelog WHERE id IS NOT NULL
  QUALIFY __lsn = max(__lsn) OVER (PARTITION BY id) AND __op = 'd'
), marked AS (
  SELECT *, coalesce(id IN (SELECT id FROM gone), false) AS erased FROM customer_changelog
)
SELECT id, CASE WHEN NOT erased THEN first_name END AS first_name, CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN email END AS email, __op, __source_ts_ms, __lsn, erased
FROM marked"""

UNDO_BULK_TRANSACTION = f"""
WITH {ENVELOPES}, own AS (
  SELECT *, CASE WHEN op <> 'd' THEN [first_name, last_name, email] END AS leaves
  FROM captured WHERE topic = 'shop.sales.customers'
), placed AS (
  SELECT *, lag(lsn) OVER in_order AS previous_lsn, lag(leaves) OVER in_order AS previous,
         first_value(tx_id) OVER newest_first AS latest_tx, first_value(leaves) OVER newest_first AS latest
  FROM own WINDOW in_order AS (PARTITION BY id ORDER BY lsn), newest_first AS (PARTITION BY id ORDER BY lsn DESC)
), firsts AS (
  SELECT tx_id, id, latest_tx, latest,
         CASE WHEN op = 'c' THEN NULL
              WHEN op = 'u' AND old IS NOT NULL THEN [old.first_name, old.last_name, old.email]
              WHEN previous_lsn IS NOT NULL THEN previous ELSE original END AS restored
  FROM placed LEFT JOIN (SELECT id, [first_name, last_name, email] AS original FROM source_customers) USING (id)
  WHERE tx_id = (SELECT tx_id FROM own WHERE tx_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
  QUALIFY lsn = min(lsn) OVER (PARTITION BY id)
)
SELECT tx_id, id, restored[1] AS first_name, restored[2] AS last_name, restored[3] AS email,
       CASE WHEN latest_tx IS DISTINCT FROM tx_id THEN 'conflict' WHEN latest IS NOT DISTINCT FROM restored THEN 'none'
            WHEN latest IS NULL THEN 'insert' WHEN restored IS NULL THEN 'delete' ELSE 'update' END AS action
FROM firsts"""
