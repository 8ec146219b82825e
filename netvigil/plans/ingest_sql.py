"""Reference SQL (DuckDB) for the delivered-CSV jobs."""

from __future__ import annotations

from netvigil.plans.hashed_sql import LATEST_DETECTOR_SQL, confusion_sql, hashed_vector_sql, nearest_sql, rates_sql
from netvigil.schema import FEATURES

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
# The same field rule as the Spark splitter, in RE2 syntax.
_FIELD = ''',((?:[^,"]|"[^"]*(?:"|$))*)'''


def _ok(i: int, type_: str) -> str:
    f = f"f[{i + 1}]"
    filled = f"({f} IS NOT NULL AND {f} <> '')"
    if type_ == "bigint":
        return f"({filled} AND regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
    if type_ == "double":
        return (
            f"({filled} AND regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND coalesce(isfinite(TRY_CAST({f} AS DOUBLE)), false))"
        )
    return filled


_CHECKS = " AND ".join(_ok(i, t) for i, (_, t) in enumerate(FEATURES))

PARSED_LINES_SQL = f"""WITH
raw AS (SELECT file_name, line_no, line, coalesce(regexp_full_match(line, '\\s*'), true) AS blank FROM csv_drops),
split AS (SELECT *, CASE WHEN blank THEN NULL ELSE list_transform(regexp_extract_all(',' || line, '{_FIELD}', 1), lambda x:
    CASE WHEN length(trim(x, {_WS})) >= 2 AND starts_with(trim(x, {_WS}), '"') AND ends_with(trim(x, {_WS}), '"')
         THEN trim(substr(trim(x, {_WS}), 2, length(trim(x, {_WS})) - 2), {_WS}) ELSE trim(x, {_WS}) END) END AS f
    FROM raw),
counted AS (SELECT *, len(f) AS n FROM split),
widths AS (SELECT file_name, CAST(arg_max(n, (c, n)) AS INTEGER) AS width
           FROM (SELECT file_name, n, count(*) AS c FROM counted WHERE NOT blank GROUP BY file_name, n) GROUP BY file_name),
parsed AS (
  SELECT c.*, w.width,
    CASE WHEN w.width = 42 THEN 'labeled' WHEN w.width = 41 THEN 'unlabeled' ELSE 'rejected' END AS kind,
    CASE WHEN c.blank THEN NULL
         WHEN w.width NOT IN (41, 42) THEN 'file_width'
         WHEN c.n <> w.width THEN 'field_count'
         WHEN NOT ({_CHECKS} AND (w.width = 41 OR (f[42] IS NOT NULL AND f[42] <> ''))) THEN 'bad_value'
    END AS reason
  FROM counted c LEFT JOIN widths w USING (file_name)),
lines AS (SELECT *, (NOT blank AND reason IS NULL) AS valid FROM parsed)"""

_TYPED = ", ".join(
    (f"f[{i + 1}] AS {n}" if t == "string" else f"CAST(f[{i + 1}] AS {t.upper()}) AS {n}")
    for i, (n, t) in enumerate(FEATURES)
).replace(" AS count", ' AS "count"')

INGEST_CONNECTION_CSV_SQL = PARSED_LINES_SQL + f"""
SELECT file_name, line_no, {_TYPED}, CASE WHEN width = 42 THEN f[42] END AS label FROM lines WHERE valid"""

QUARANTINE_BAD_LINES_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, reason, line FROM lines WHERE NOT blank AND NOT valid"""

CSV_FILE_REPORT_SQL = PARSED_LINES_SQL + """
SELECT file_name, max(width) AS width, max(kind) AS kind,
       CAST(count(*) FILTER (NOT blank) AS BIGINT) AS lines, CAST(count(*) FILTER (valid) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (NOT blank AND NOT valid) AS BIGINT) AS bad_lines,
       CAST(count(*) FILTER (blank) AS BIGINT) AS blank_lines
FROM lines GROUP BY file_name"""

STREAM_INGEST_CSV_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, valid FROM lines WHERE NOT blank"""


def _scored_lines_sql() -> str:
    return PARSED_LINES_SQL + f""",
typed AS (SELECT row_number() OVER () AS conn_id, file_name, line_no, kind, {_TYPED},
                 CASE WHEN width = 42 THEN f[42] END AS label FROM lines WHERE valid),
src AS (SELECT * FROM typed),
{hashed_vector_sql('src')},
det AS ({LATEST_DETECTOR_SQL}),
cen AS (SELECT DISTINCT c.detector_id, c.cluster, c.center FROM detector_centers c JOIN det USING (detector_id)),
{nearest_sql('cen')},
scored AS (SELECT s.file_name, s.label, n.score > (SELECT threshold FROM det) AS flagged
           FROM nearest n JOIN src s USING (conn_id))"""


def _build_scored_sql() -> tuple[str, str]:
    base = _scored_lines_sql()
    score_files = base + """,
per AS (SELECT file_name, CAST(count(*) AS BIGINT) AS rows_scored, CAST(count(*) FILTER (flagged) AS BIGINT) AS anomaly_count
        FROM scored GROUP BY file_name),
files AS (SELECT file_name, CAST(count(*) FILTER (NOT blank AND NOT valid) AS BIGINT) AS rows_quarantined
          FROM lines WHERE kind <> 'rejected' GROUP BY file_name)
SELECT f.file_name, CAST(coalesce(p.rows_scored, 0) AS BIGINT) AS rows_scored, f.rows_quarantined,
       CAST(coalesce(p.anomaly_count, 0) AS BIGINT) AS anomaly_count
FROM files f LEFT JOIN per p USING (file_name)"""
    evaluate_files = base + f""",
cm AS (SELECT file_name, {confusion_sql('label', 'flagged')} FROM scored WHERE label IS NOT NULL GROUP BY file_name)
SELECT file_name, tp, tn, fp, fn, anomaly, {rates_sql()} FROM cm"""
    return score_files, evaluate_files


SCORE_CSV_FILES_SQL, EVALUATE_CSV_FILES_SQL = _build_scored_sql()

BIND_SCHEMA_SQL = PARSED_LINES_SQL + f""",
kinds AS (SELECT file_name, max(kind) AS kind FROM lines GROUP BY file_name)
SELECT file_name, kind,
       CASE WHEN kind = 'labeled' THEN [{", ".join(f"'{n}'" for n, _ in FEATURES)}, 'label']
            WHEN kind = 'unlabeled' THEN [{", ".join(f"'{n}'" for n, _ in FEATURES)}] END AS column_names
FROM kinds"""
