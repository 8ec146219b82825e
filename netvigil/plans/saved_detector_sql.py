"""Reference SQL (DuckDB) for the saved-detector jobs, used by the tests to
check the Spark jobs on small data sets."""

from __future__ import annotations

from netvigil.plans.hashed_sql import (
    RECORDS_ONE_SQL, TRAFFIC_ONE_SQL, confusion_sql, keyed_uniform_sql, rates_sql, scored_all_detectors_sql,
    scored_latest_sql,
)

_T = scored_latest_sql(TRAFFIC_ONE_SQL)
_R = scored_latest_sql(RECORDS_ONE_SQL)
_THR = "(SELECT threshold FROM det)"
_FLAG = f"n.score > {_THR}"

ANOMALY_SCORE_SQL = _T + "\nSELECT conn_id, cluster, score FROM nearest"

CENTER_LOOKUP_SQL = _T + "\nSELECT n.conn_id, n.cluster, c.center FROM nearest n JOIN cen c USING (detector_id, cluster)"

FLAG_ANOMALY_SQL = _T + f""",
allc AS ({TRAFFIC_ONE_SQL})
SELECT a.conn_id, n.score, n.score > {_THR} AS is_anomaly FROM allc a LEFT JOIN nearest n USING (conn_id)"""

FILTER_ANOMALIES_SQL = _T + f"""
SELECT n.conn_id, s.capture_ts, s.service, n.score FROM nearest n JOIN src s USING (conn_id) WHERE {_FLAG}"""

ANOMALY_SAMPLE_SQL = _T + f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, conn_id) AS INTEGER) AS rank, conn_id, score
FROM nearest n WHERE {_FLAG} ORDER BY score DESC, conn_id LIMIT 10"""

TOP_ANOMALIES_PER_CLUSTER_SQL = _T + f"""
SELECT cluster, rank, conn_id, score FROM (
  SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY score DESC, conn_id) AS INTEGER) AS rank,
         conn_id, score FROM nearest n WHERE {_FLAG}) WHERE rank <= 3"""

ANOMALY_COUNT_SQL = _T + f"""
SELECT (SELECT detector_id FROM det) AS detector_id, CAST(count(*) AS BIGINT) AS rows_scored,
       CAST(count(*) FILTER ({_FLAG}) AS BIGINT) AS anomaly_count FROM nearest n"""

CLUSTER_PROFILE_SQL = _T + f"""
SELECT n.cluster, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER ({_FLAG}) AS BIGINT) AS anomalies,
       avg(n.score) AS mean_score, max(n.score) AS max_score,
       avg(CAST(s.src_bytes AS DOUBLE)) AS mean_src_bytes, avg(CAST(s.dst_bytes AS DOUBLE)) AS mean_dst_bytes
FROM nearest n JOIN src s USING (conn_id) GROUP BY n.cluster"""

SCORE_HISTOGRAM_SQL = _T + f"""
SELECT CAST(CASE WHEN n.score >= 1 THEN floor(log10(n.score)) ELSE -1 END AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER ({_FLAG}) AS BIGINT) AS anomalies,
       min(n.score) AS min_score, max(n.score) AS max_score
FROM nearest n GROUP BY 1"""

ANOMALY_RATE_BY_HOUR_SQL = _T + f""",
allc AS ({TRAFFIC_ONE_SQL}),
per AS (SELECT date_trunc('hour', a.capture_ts) AS hour, CAST(count(*) AS BIGINT) AS connections,
               CAST(count(n.conn_id) AS BIGINT) AS scored, CAST(count(*) FILTER ({_FLAG}) AS BIGINT) AS anomalies
        FROM allc a LEFT JOIN nearest n USING (conn_id) GROUP BY 1)
SELECT hour, connections, scored, anomalies,
       CASE WHEN scored = 0 THEN 0.0 ELSE CAST(anomalies AS DOUBLE) / scored END AS anomaly_rate FROM per"""

DETECTION_BY_SERVICE_SQL = _T + f"""
SELECT s.service, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER ({_FLAG}) AS BIGINT) AS anomalies,
       CAST(count(*) FILTER ({_FLAG}) AS DOUBLE) / count(*) AS anomaly_rate
FROM nearest n JOIN src s USING (conn_id) GROUP BY s.service"""

PERCENTILE_THRESHOLD_SQL = _T + f""",
smp AS (SELECT score FROM nearest WHERE {keyed_uniform_sql('sample', 'conn_id')} < 0.1),
ranked AS (SELECT score, row_number() OVER (ORDER BY score) - 1 AS r FROM smp),
cnt AS (SELECT count(*) AS n FROM smp)
SELECT CAST(n AS BIGINT) AS sample_rows,
       (SELECT score FROM ranked WHERE r = CAST(floor(0.95 * (n - 1)) AS BIGINT)) AS threshold FROM cnt"""

ASSIGN_CLUSTER_SQL = _R + "\nSELECT conn_id, cluster FROM nearest"

ATTACH_LABELS_SQL = _R + "\nSELECT n.conn_id, s.label, n.cluster, n.score FROM nearest n JOIN src s USING (conn_id)"

_CM = _R + f""",
cm AS (SELECT {confusion_sql('s.label', _FLAG)} FROM nearest n JOIN src s USING (conn_id))"""

CONFUSION_MATRIX_SQL = _CM + "\nSELECT tp, tn, fp, fn, anomaly FROM cm"

DETECTION_METRICS_SQL = _CM + f"\nSELECT {rates_sql()} FROM cm"

WRITE_REPORT_SQL = _CM + f""",
r AS (SELECT *, {rates_sql()} FROM cm)
SELECT 'TP' AS metric, CAST(tp AS DOUBLE) AS value FROM r
UNION ALL SELECT 'TN', CAST(tn AS DOUBLE) FROM r
UNION ALL SELECT 'FP', CAST(fp AS DOUBLE) FROM r
UNION ALL SELECT 'FN', CAST(fn AS DOUBLE) FROM r
UNION ALL SELECT 'Anomaly', CAST(anomaly AS DOUBLE) FROM r
UNION ALL SELECT 'False Positive Rate', false_positive_rate FROM r
UNION ALL SELECT 'Accuracy', accuracy FROM r
UNION ALL SELECT 'Precision', precision FROM r
UNION ALL SELECT 'Recall', recall FROM r
UNION ALL SELECT 'F1-score', f1 FROM r"""

CLUSTER_LABEL_MIX_SQL = _R + """,
per AS (SELECT n.cluster, s.label, CAST(count(*) AS BIGINT) AS rows FROM nearest n JOIN src s USING (conn_id)
        GROUP BY n.cluster, s.label)
SELECT cluster, label, rows, CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY cluster) AS share FROM per"""

METRICS_BY_ATTACK_CATEGORY_SQL = _R + f""",
per AS (SELECT coalesce(c.category, 'unmatched') AS category, CAST(count(*) AS BIGINT) AS rows,
               CAST(count(*) FILTER ({_FLAG}) AS BIGINT) AS flagged
        FROM nearest n JOIN src s USING (conn_id)
        LEFT JOIN attack_types c ON c.attack = regexp_replace(s.label, '\\.$', '')
        GROUP BY 1)
SELECT category, rows, flagged, CAST(flagged AS DOUBLE) / rows AS flag_rate FROM per"""

THRESHOLD_SWEEP_METRICS_SQL = _R + f""",
smp AS (SELECT score FROM nearest WHERE {keyed_uniform_sql('sample', 'conn_id')} < 0.1),
ranked AS (SELECT score, row_number() OVER (ORDER BY score) - 1 AS r FROM smp),
cnt AS (SELECT count(*) AS n FROM smp),
ps AS (SELECT CAST(p AS DOUBLE) AS p FROM (VALUES ('0.90'), ('0.95'), ('0.99')) v(p)),
thr AS (SELECT p, (SELECT score FROM ranked WHERE r = CAST(floor(p * (n - 1)) AS BIGINT)) AS threshold FROM ps, cnt),
cm AS (SELECT t.p, t.threshold, {confusion_sql('s.label', 'n.score > t.threshold')}
       FROM thr t CROSS JOIN nearest n JOIN src s USING (conn_id) GROUP BY t.p, t.threshold)
SELECT p, threshold, tp, tn, fp, fn, anomaly, {rates_sql()} FROM cm"""

RESCORE_AFTER_LABEL_FIXES_SQL = _R + f""",
win AS (SELECT conn_id, arg_max(label, (fixed_ts, fix_id)) AS fixed FROM label_fixes GROUP BY conn_id),
lab AS (SELECT n.conn_id, {_FLAG} AS flagged, s.label AS before_label,
               CASE WHEN w.conn_id IS NULL THEN s.label ELSE w.fixed END AS after_label
        FROM nearest n JOIN src s USING (conn_id) LEFT JOIN win w USING (conn_id)),
b AS (SELECT 'before' AS version, {confusion_sql('before_label', 'flagged')} FROM lab),
a AS (SELECT 'after' AS version, {confusion_sql('after_label', 'flagged')} FROM lab),
ba AS (SELECT * FROM b UNION ALL SELECT * FROM a)
SELECT version, tp, tn, fp, fn, anomaly, {rates_sql()} FROM ba"""

_TA = scored_all_detectors_sql(TRAFFIC_ONE_SQL)

SCORE_WITH_SAVED_DETECTOR_SQL = _TA + """,
tot AS (SELECT count(DISTINCT conn_id) AS n FROM conn_traffic)
SELECT d.detector_id, CAST(count(n.conn_id) AS BIGINT) AS rows_scored,
       CAST(tot.n - count(n.conn_id) AS BIGINT) AS rows_rejected,
       CAST(count(*) FILTER (n.score > d.threshold) AS BIGINT) AS anomaly_count
FROM detectors d LEFT JOIN nearest n USING (detector_id) CROSS JOIN tot GROUP BY d.detector_id, tot.n"""

DETECTOR_AGREEMENT_SQL = _TA + """,
fl AS (SELECT n.conn_id, n.detector_id, n.score > d.threshold AS f FROM nearest n JOIN detectors d USING (detector_id))
SELECT a.detector_id AS detector_a, b.detector_id AS detector_b,
       CAST(count(*) FILTER (a.f AND b.f) AS BIGINT) AS both,
       CAST(count(*) FILTER (a.f AND NOT b.f) AS BIGINT) AS only_a,
       CAST(count(*) FILTER (NOT a.f AND b.f) AS BIGINT) AS only_b,
       CAST(count(*) FILTER (NOT a.f AND NOT b.f) AS BIGINT) AS neither
FROM fl a JOIN fl b ON a.conn_id = b.conn_id AND a.detector_id < b.detector_id GROUP BY 1, 2"""

CLUSTERING_COST_SQL = scored_all_detectors_sql(RECORDS_ONE_SQL) + """
SELECT detector_id, CAST(count(*) AS BIGINT) AS rows, coalesce(sum(score), 0.0) AS wssse FROM nearest GROUP BY detector_id"""

_SLOT_NAMES = (
    "['duration'] || list_transform(range(8), lambda b: 'protocol_type#' || b)"
    " || list_transform(range(16), lambda b: 'service#' || b) || list_transform(range(8), lambda b: 'flag#' || b)"
)

CLUSTER_CENTERS_SQL = f"""
WITH c AS (SELECT DISTINCT detector_id, cluster, center FROM detector_centers),
names AS (SELECT {_SLOT_NAMES} || ['src_bytes', 'dst_bytes', 'land', 'wrong_fragment', 'urgent', 'hot',
  'num_failed_logins', 'logged_in', 'num_compromised', 'root_shell', 'su_attempted', 'num_root',
  'num_file_creations', 'num_shells', 'num_access_files', 'num_outbound_cmds', 'is_host_login', 'is_guest_login',
  'count', 'srv_count', 'serror_rate', 'srv_serror_rate', 'rerror_rate', 'srv_rerror_rate', 'same_srv_rate',
  'diff_srv_rate', 'srv_diff_host_rate', 'dst_host_count', 'dst_host_srv_count', 'dst_host_same_srv_rate',
  'dst_host_diff_srv_rate', 'dst_host_same_src_port_rate', 'dst_host_srv_diff_host_rate', 'dst_host_serror_rate',
  'dst_host_srv_serror_rate', 'dst_host_rerror_rate', 'dst_host_srv_rerror_rate'] AS n)
SELECT detector_id, cluster, CAST(s AS INTEGER) AS slot, names.n[s + 1] AS feature, center[s + 1] AS value
FROM c CROSS JOIN names CROSS JOIN range(70) t(s)"""

CENTER_PROJECTION_SQL = """
SELECT DISTINCT detector_id, cluster, center[1] AS x, center[2] AS y FROM detector_centers"""

LOAD_DETECTOR_SQL = f"""
WITH det AS (SELECT detector_id, threshold FROM detectors ORDER BY created_ts DESC, detector_id DESC LIMIT 1)
SELECT DISTINCT c.detector_id, c.cluster, c.center, det.threshold FROM detector_centers c JOIN det USING (detector_id)"""

SAVE_DETECTOR_SQL = """
SELECT DISTINCT c.detector_id, c.cluster, c.center, d.threshold, d.k FROM detector_centers c JOIN detectors d USING (detector_id)"""

STREAM_HOURLY_ANOMALY_COUNTS_SQL = _T + f""",
allc AS ({TRAFFIC_ONE_SQL}),
w AS (SELECT a.conn_id, date_trunc('hour', a.capture_ts) AS window_start,
             a.arrival_ts > date_trunc('hour', a.capture_ts) + INTERVAL 2 HOUR AS late,
             n.conn_id IS NOT NULL AS valid, coalesce({_FLAG}, false) AS anomaly
      FROM allc a LEFT JOIN nearest n USING (conn_id))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) FILTER (NOT late) AS BIGINT) AS rows,
       CAST(count(*) FILTER (NOT late AND NOT valid) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (NOT late AND anomaly) AS BIGINT) AS anomalies,
       CAST(count(*) FILTER (late) AS BIGINT) AS late_dropped
FROM w GROUP BY window_start"""

STREAM_SCORE_TRAFFIC_SQL = _T + f"""
SELECT n.conn_id, s.capture_ts, s.arrival_ts, n.cluster, n.score FROM nearest n JOIN src s USING (conn_id) WHERE {_FLAG}"""

EVALUATE_SQL = f"""
SELECT * FROM ({_CM}
SELECT 'conn_records' AS table_name, CAST(tp + tn + fp + fn AS BIGINT) AS rows_scored, tp, tn, fp, fn, anomaly, {rates_sql()} FROM cm)
UNION ALL
SELECT * FROM ({_T}
SELECT 'conn_traffic' AS table_name, CAST(count(*) AS BIGINT) AS rows_scored, CAST(NULL AS BIGINT) AS tp,
       CAST(NULL AS BIGINT) AS tn, CAST(NULL AS BIGINT) AS fp, CAST(NULL AS BIGINT) AS fn,
       CAST(count(*) FILTER ({_FLAG}) AS BIGINT) AS anomaly, CAST(NULL AS DOUBLE) AS false_positive_rate,
       CAST(NULL AS DOUBLE) AS accuracy, CAST(NULL AS DOUBLE) AS precision, CAST(NULL AS DOUBLE) AS recall,
       CAST(NULL AS DOUBLE) AS f1 FROM nearest n)"""
