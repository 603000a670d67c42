"""DuckDB SQL equivalents of the reports in ``queries`` that do not use a model. Ids must be unique."""

import string

_SPACE = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"
_WORD = r"[^\x20\x09-\x0D]+"
_TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _split_words_sql(table: str, key: str, text: str, pattern: str) -> str:
    return f"SELECT {key}, regexp_extract_all(coalesce({text}, ''), '{pattern}') AS words FROM {table}"


def _passages_sql(table: str, key: str, width: str) -> str:
    """Build a query for every n-gram (``passage``) of ``width`` words, with its 1-based ``start`` position."""
    starts = f"range(1, len(words) - {width} + 2)"
    return f"""
  SELECT {key}, {width} AS width, unnest({starts}) AS start,
         unnest([array_to_string(words[i:i + {width} - 1], ' ') FOR i IN {starts}]) AS passage
  FROM {table} WHERE len(words) > 0"""


COMMON_LINE_REMOVAL = f"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, {_ascii_lower_sql(f"trim(line, {_SPACE})")} AS key FROM lines
), counted AS (
  SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS common FROM keyed GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), '')) AS kept_sha256
FROM keyed JOIN counted USING (key) GROUP BY doc_id"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS ({_split_words_sql("documents", "doc_id", _ascii_lower_sql("text"), _WORD)}),
shingles AS (SELECT DISTINCT doc_id, passage FROM ({_passages_sql("split", "doc_id", "least(len(words), 5)")})),
sizes AS (SELECT doc_id, count(passage) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap FROM shingles x JOIN shingles y USING (passage) GROUP BY ALL
), links AS (
  SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
  WHERE 100 * overlap >= 75 * (x.size + y.size - overlap)
), reach (doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH split AS ({_split_words_sql("documents", "doc_id", "text", _WORD)}), repeated AS (
  FROM ({_passages_sql("split", "doc_id", "50")}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
  SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeated
), kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
  ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

BENCHMARK_OVERLAP = f"""
WITH split AS ({_split_words_sql("documents", "doc_id", _ascii_lower_sql("text"), _TOKEN)}),
items AS ({_split_words_sql("benchmark", "item_id", _ascii_lower_sql("text"), _TOKEN)}),
wanted AS (SELECT item_id, width AS size, passage FROM ({_passages_sql("items", "item_id", "least(len(words), 10)")})),
hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
  FROM ({_passages_sql("split, (SELECT DISTINCT size FROM wanted)", "doc_id", "size")}) JOIN wanted USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
