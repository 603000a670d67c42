"""DuckDB common table expressions (CTEs) shared by the other ``*_sql`` modules."""

CUSTOMER_TOPICS = "('shop.sales.customers', 'outlet.sales.customers')"

# changes: the changelog deduplicated by id and LSN. replica: the latest row per id, excluding deleted ids.
CHANGES = """
changes AS (
  SELECT * FROM customer_changelog WHERE id IS NOT NULL AND __lsn IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, __lsn
    ORDER BY __source_ts_ms DESC NULLS LAST, __op DESC NULLS LAST, email DESC NULLS LAST,
             first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
), replica AS (
  SELECT * FROM changes
  QUALIFY __lsn = max(__lsn) OVER (PARTITION BY id) AND __op IS DISTINCT FROM 'd'
)"""

# flat: flattened envelopes with their row images. well_formed: valid changes. captured: deduplicated valid changes.
ENVELOPES = """
imaged AS (
  SELECT *, CASE WHEN envelope.op = 'd' THEN envelope.before ELSE envelope.after END AS image
  FROM change_envelopes WHERE envelope IS NOT NULL
), flat AS (
  SELECT record_no, record_key.id AS key_id, envelope.source.name AS server, envelope.source."table" AS table_name,
         envelope.source.name || '.' || envelope.source.schema || '.' || envelope.source."table" AS topic,
         image.id::BIGINT AS id, image.first_name AS first_name, image.last_name AS last_name, image.email AS email,
         envelope.op AS op, envelope.source.lsn AS lsn, envelope.source.tx_id AS tx_id,
         envelope.source.ts_ms AS source_ts_ms, envelope.ts_ms AS capture_ts_ms, envelope.before AS old
  FROM imaged
), well_formed AS (
  SELECT * FROM flat WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL AND lsn IS NOT NULL AND topic IS NOT NULL
), captured AS (
  SELECT * FROM well_formed QUALIFY record_no = max(record_no) OVER (PARTITION BY topic, id, lsn)
)"""


def _text(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN {json_expr} ->> '$.{path}' END"


def _json_integer_sql(json_expr: str, path: str) -> str:
    is_integer = f"json_type({json_expr}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({json_expr} ->> '$.{path}' AS BIGINT) END"


# line_changes: well-formed envelopes parsed from the JSON lines. deciding: the latest change per topic and id.
JSON_LINES = f"""
documents AS (
  SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text END::JSON AS doc FROM envelope_lines
), line_images AS (
  SELECT *, CASE WHEN {_text("doc", "op")} = 'd' THEN doc -> '$.before' ELSE doc -> '$.after' END AS image
  FROM documents
), line_fields AS (
  SELECT line_no, image, {_text("doc", "op")} AS op,
         {_text("doc", "source.name")} || '.' || {_text("doc", "source.schema")} || '.'
           || {_text("doc", "source.table")} AS topic,
         {_json_integer_sql("doc", "source.lsn")} AS lsn, {_json_integer_sql("doc", "source.ts_ms")} AS source_ts_ms,
         {_json_integer_sql("doc", "ts_ms")} AS capture_ts_ms, {_json_integer_sql("image", "id")} AS id,
         {_text("image", "first_name")} AS first_name, {_text("image", "last_name")} AS last_name,
         {_text("image", "email")} AS email, {_json_integer_sql("image", "customer_id")} AS customer_id,
         {_text("image", "status")} AS status, {_json_integer_sql("image", "total_cents")} AS total_cents,
         {_text("image", "town")} AS town,
         coalesce({_text("image", "postal_code")}, ({_json_integer_sql("image", "postal_code")})::VARCHAR) AS postal_code
  FROM line_images
), line_changes AS (
  SELECT * FROM line_fields
  WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL AND lsn IS NOT NULL AND topic IS NOT NULL
), deciding AS (
  SELECT * FROM line_changes QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY lsn DESC, line_no DESC) = 1
)"""

# saved: the latest committed offset per consumer group and topic partition.
SAVED_OFFSETS = """
saved AS (
  SELECT consumer_group, topic, partition_no, arg_max(next_offset, commit_no) AS saved_offset
  FROM consumer_commits GROUP BY ALL
)"""


def floor_to(expr: str, step: int) -> str:
    return f"(({expr}) - (({expr}) % {step} + {step}) % {step})"


def window_start_ms(timestamp_expr: str, window_ms: int) -> str:
    return f"({floor_to(f'epoch_us({timestamp_expr})', 1000 * window_ms)} // 1000)"
