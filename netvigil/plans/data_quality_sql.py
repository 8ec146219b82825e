"""Reference SQL (DuckDB) for the data-quality and merge jobs."""

from __future__ import annotations

from netvigil.plans.hashed_sql import VALID_SQL
from netvigil.schema import FEATURE_NAMES, FEATURES


def _quality_sql(table: str) -> str:
    parts = []
    for name, type_ in FEATURES:
        q = f'"{name}"'
        nans = f"count(*) FILTER (isnan({q}))" if type_ == "double" else "0"
        inf = f"count(*) FILTER (isinf({q}))" if type_ == "double" else "0"
        neg = f"count(*) FILTER ({q} < 0)" if type_ != "string" else "0"
        blank = f"count(*) FILTER (trim({q}, ' \t\n\x0b\x0c\r') = '')" if type_ == "string" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER ({q} IS NULL) AS BIGINT) AS nulls, CAST({nans} AS BIGINT) AS nans, "
            f"CAST({inf} AS BIGINT) AS infinities, CAST({neg} AS BIGINT) AS negatives, "
            f"CAST({blank} AS BIGINT) AS blank_strings, "
            f"CAST(count(*) FILTER (NOT coalesce({VALID_SQL}, false)) AS BIGINT) AS invalid_rows FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


FEATURE_QUALITY_REPORT_SQL = _quality_sql("conn_records") + "\nUNION ALL " + _quality_sql("conn_traffic")

_FEATS = ", ".join(f'"{n}"' for n in FEATURE_NAMES)


def _dup_sql(table: str) -> str:
    order = " ORDER BY conn_id, arrival_ts" if table == "conn_traffic" else ""
    return f"""SELECT '{table}' AS table_name, ids.rows, ids.distinct_conn_ids, ids.repeated_conn_ids,
       tup.distinct_feature_records, tup.largest_feature_group FROM
 (SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_conn_ids,
         CAST(count(*) FILTER (n > 1) AS BIGINT) AS repeated_conn_ids
  FROM (SELECT conn_id, count(*) AS n FROM {table} GROUP BY conn_id)) ids,
 (SELECT CAST(count(*) AS BIGINT) AS distinct_feature_records, CAST(coalesce(max(g), 0) AS BIGINT) AS largest_feature_group
  FROM (SELECT count(*) AS g FROM (SELECT DISTINCT ON (conn_id) conn_id, {_FEATS} FROM {table}{order})
        GROUP BY {_FEATS})) tup"""


DUPLICATE_DELIVERY_REPORT_SQL = _dup_sql("conn_records") + "\nUNION ALL\n" + _dup_sql("conn_traffic")

LABEL_CATEGORIES_SQL = """
WITH lab AS (SELECT DISTINCT ON (conn_id) conn_id, label FROM conn_records),
per AS (SELECT label, CAST(count(*) AS BIGINT) AS rows FROM lab GROUP BY label)
SELECT p.label, p.rows, a.category FROM per p LEFT JOIN attack_types a ON a.attack = regexp_replace(p.label, '\\.$', '')"""


def _count_sql(table: str, valid: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS stored_rows,
       CAST(count(*) AS BIGINT) AS connections, CAST(count(*) FILTER (ok) AS BIGINT) AS valid_connections
FROM (SELECT conn_id, count(*) AS n, {valid} AS ok FROM {table} GROUP BY conn_id)"""


ROW_COUNT_SQL = (
    _count_sql("conn_records", f"bool_or(coalesce({VALID_SQL}, false))") + "\nUNION ALL\n" + _count_sql("conn_traffic", f"arg_min(coalesce({VALID_SQL}, false), arrival_ts)")
)

LATE_ARRIVAL_REPORT_SQL = """
WITH per AS (SELECT conn_id, count(*) AS n, arg_min(capture_ts, arrival_ts) AS capture_ts, min(arrival_ts) AS first_arrival
             FROM conn_traffic GROUP BY conn_id),
d AS (SELECT *, epoch_us(first_arrival) - epoch_us(capture_ts) AS delay,
             CAST(date_trunc('day', capture_ts) AS DATE) AS day FROM per)
SELECT day, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS connections,
       CAST(count(*) FILTER (delay > 300000000) AS BIGINT) AS late,
       CAST(count(*) FILTER (n > 1) AS BIGINT) AS redelivered,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day"""

APPLY_LABEL_FIXES_SQL = """
WITH lab AS (SELECT DISTINCT ON (conn_id) conn_id, label AS old_label FROM conn_records),
win AS (SELECT conn_id, arg_max(label, (fixed_ts, fix_id)) AS label, arg_max(fix_id, (fixed_ts, fix_id)) AS fix_id
        FROM label_fixes GROUP BY conn_id)
SELECT l.conn_id, l.old_label, CASE WHEN w.fix_id IS NULL THEN l.old_label ELSE w.label END AS label, w.fix_id
FROM lab l LEFT JOIN win w USING (conn_id)"""

UPSERT_TRAFFIC_SQL = """
SELECT conn_id, arg_min(capture_ts, arrival_ts) AS capture_ts, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts,
       CAST(count(DISTINCT arrival_ts) AS BIGINT) AS deliveries
FROM conn_traffic GROUP BY conn_id"""

BINARIZE_LABEL_SQL = """
SELECT conn_id, label IS DISTINCT FROM 'normal.' AS is_attack FROM (SELECT DISTINCT ON (conn_id) conn_id, label FROM conn_records)"""
