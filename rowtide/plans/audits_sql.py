"""DuckDB reference queries for the plans in ``audits``."""

from rowtide.plans.dataset_sql import CHANGES, ENVELOPES, floor_to


def _diff_columns_sql(left: str, right: str) -> str:
    columns = ("first_name", "last_name", "email")
    diff_exprs = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def _range_checksums_sql(table: str) -> str:
    columns = ("id::VARCHAR", "first_name", "last_name", "email")
    serialized_row = " || ".join(
        f"coalesce(strlen({name}) || ':' || {name}, '-')" for name in columns
    )
    hash_sums = ", ".join(
        f"sum(('0x' || substr(sha256({serialized_row}), {start}, 10))::BIGINT)"
        for start in (1, 11, 21)
    )
    digest = f"md5(concat_ws(':', count(*), {hash_sums}))"
    return f"SELECT {floor_to('id', 100)} AS range_start, count(*) AS n, {digest} AS digest FROM {table} GROUP BY ALL"


REPLICA_SOURCE_DIFF = f"""
WITH {CHANGES}
SELECT id, 'c' AS repair_op, first_name, last_name, email, NULL::VARCHAR AS differing
FROM source_customers ANTI JOIN replica USING (id)
UNION ALL SELECT id, 'd', first_name, last_name, email, NULL FROM replica ANTI JOIN source_customers USING (id)
UNION ALL SELECT id, 'u', s.first_name, s.last_name, s.email, {_diff_columns_sql("s", "r")} AS differing
FROM source_customers s JOIN replica r USING (id) WHERE differing <> ''"""

REPLICA_RANGE_CHECKSUMS = f"""
WITH {CHANGES}
SELECT range_start, coalesce(s.n, 0) AS source_rows, coalesce(r.n, 0) AS replica_rows,
       s.digest IS NOT DISTINCT FROM r.digest AS matches, s.digest AS source_digest, r.digest AS replica_digest
FROM ({_range_checksums_sql("source_customers")}) s FULL JOIN ({_range_checksums_sql("replica")}) r USING (range_start)"""

RESNAPSHOT_MISSED_DELETES = f"""
WITH {CHANGES}, marked AS (
  SELECT *, (SELECT max(__lsn) FROM changes WHERE __op = 'r') AS snapshot_lsn FROM changes
)
SELECT id, snapshot_lsn, __lsn AS last_lsn, email AS last_email, lead(__lsn) OVER w IS NOT NULL AS seen_later
FROM marked WINDOW w AS (PARTITION BY id ORDER BY __lsn)
QUALIFY __lsn < snapshot_lsn AND coalesce(lead(__lsn) OVER w > snapshot_lsn, true) AND __op IS DISTINCT FROM 'd'"""

CHANGELOG_COLUMN_PROFILE = """
WITH cells AS (
  SELECT CASE WHEN __op IN ('r', 'c', 'u', 'd') THEN __op ELSE 'other' END AS op_class,
         unnest(['first_name', 'last_name', 'email']) AS column_name, unnest([first_name, last_name, email]) AS cell
  FROM customer_changelog
)
SELECT op_class, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(strlen(cell)) AS max_bytes
FROM cells GROUP BY ALL"""

OP_SEQUENCE_VIOLATIONS = f"""
WITH {CHANGES}, linked AS (
  SELECT id, __lsn, __op, lag(__lsn) OVER w AS previous_lsn, lag(__op) OVER w AS previous_op,
         previous_lsn IS NOT NULL AND previous_op IS DISTINCT FROM 'd' AS alive
  FROM changes WINDOW w AS (PARTITION BY id ORDER BY __lsn)
)
SELECT * EXCLUDE (alive),
       CASE WHEN __op IS NULL OR __op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
            WHEN __op = 'c' AND alive THEN 'insert_while_alive'
            WHEN __op = 'u' AND NOT alive THEN 'update_while_absent'
            WHEN __op = 'd' AND NOT alive THEN 'delete_while_absent' END AS violation
FROM linked WHERE violation IS NOT NULL"""

COLUMN_CHANGE_AUDIT = f"""
WITH {ENVELOPES}, cells AS (
  SELECT topic, id, lsn, unnest(['first_name', 'last_name', 'email']) AS column_name,
         unnest([old.first_name, old.last_name, old.email]) AS old_value,
         unnest([first_name, last_name, email]) AS new_value, source_ts_ms, tx_id
  FROM captured WHERE op = 'u' AND old IS NOT NULL
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value"""

BEFORE_IMAGE_BREAKS = f"""
WITH {ENVELOPES}
SELECT c.topic, c.id, c.lsn, p.lsn AS previous_lsn, {_diff_columns_sql("c.old", "p")} AS differing
FROM captured c ASOF JOIN captured p ON c.topic = p.topic AND c.id = p.id AND c.lsn > p.lsn
WHERE c.op = 'u' AND c.old IS NOT NULL AND p.op <> 'd' AND differing <> ''"""

TRANSACTION_SUMMARY = f"""
WITH {ENVELOPES}
SELECT server, tx_id, count(*) AS changes, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(DISTINCT (topic, id)) AS rows_touched,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(source_ts_ms) AS commit_ts_ms
FROM captured WHERE tx_id IS NOT NULL GROUP BY ALL"""

CAPTURE_LATENCY_HOURLY = f"""
WITH {ENVELOPES}, first_captures AS (
  SELECT topic, {floor_to("source_ts_ms", 3_600_000)} AS hour_start_ms, capture_ts_ms - source_ts_ms AS latency
  FROM well_formed WHERE op <> 'r' AND latency IS NOT NULL
  QUALIFY record_no = min(record_no) OVER (PARTITION BY topic, id, lsn)
)
SELECT topic, hour_start_ms, count(*) AS changes,
       list(latency ORDER BY latency)[(count(*) + 1) // 2] AS p50_ms,
       list(latency ORDER BY latency)[(99 * count(*) + 99) // 100] AS p99_ms,
       max(latency) AS max_ms, count(*) FILTER (latency > 2000) AS slow
FROM first_captures GROUP BY ALL"""

KEY_CHANGE_LINEAGE = """
WITH RECURSIVE marks AS (
  SELECT DISTINCT id, __lsn, __op FROM customer_changelog WHERE id IS NOT NULL AND __lsn IS NOT NULL
), moves AS (
  SELECT __lsn AS move_lsn, min(id) FILTER (__op = 'd') AS old_id, min(id) FILTER (__op = 'c') AS new_id
  FROM marks GROUP BY ALL
  HAVING count(*) FILTER (__op = 'd') = 1 AND count(*) FILTER (__op = 'c') = 1 AND old_id <> new_id
), links AS (
  SELECT *, (SELECT min(__lsn) FROM marks WHERE __op = 'd' AND id = new_id AND __lsn > move_lsn) AS next_lsn FROM moves
), walks AS (
  SELECT move_lsn, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, next_lsn FROM links
  UNION ALL
  SELECT w.move_lsn, w.old_id, w.new_id, l.new_id, w.hops + 1, l.next_lsn
  FROM walks w JOIN links l ON l.move_lsn = w.next_lsn
)
SELECT move_lsn, old_id, new_id, final_id, hops, next_lsn IS NOT NULL AS deleted
FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY move_lsn)"""
