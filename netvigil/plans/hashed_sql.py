"""Shared DuckDB building blocks for the reference SQL of the jobs.

The tables are registered as views under their own names.  These fragments
restate the encoding independently of Spark: validity, one row per
connection, tokens, the murmur3_x86_32 (seed 42) bucket of each token, the
70-slot hashed vector, and the nearest saved centre.
"""

from __future__ import annotations

from netvigil.schema import DOUBLE_FEATURES, FEATURE_NAMES, TAIL_NUMERIC

_U32 = 4294967296


def _mul(a: str, c: int) -> str:
    return f"CAST((CAST({a} AS HUGEINT) * {c}) % {_U32} AS BIGINT)"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295)"


def _q(name: str) -> str:
    return f'"{name}"'


# All 41 features present and every double finite.
VALID_SQL = " AND ".join(
    (f"isfinite({_q(n)})" if n in DOUBLE_FEATURES else f"{_q(n)} IS NOT NULL") for n in FEATURE_NAMES
)
INVALID_SQL = f"NOT coalesce({VALID_SQL}, false)"

# One row per conn_id: the first arrival of live traffic, any copy of a capture.
TRAFFIC_ONE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY arrival_ts) AS rn "
    "FROM conn_traffic) WHERE rn = 1"
)
RECORDS_ONE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY conn_id) AS rn FROM conn_records) WHERE rn = 1"
)


def tokens_sql(col: str) -> str:
    """Lower-cased tokens split at ASCII white space, empty ones dropped."""
    return f"list_filter(regexp_split_to_array(lower({col}), '[ \\t\\n\\x0B\\f\\r]+'), lambda s: s <> '')"


def murmur_buckets_sql(tokens_cte: str) -> str:
    """CTEs ending in ``tb(token, b8, b16)``: bucket of each distinct token of ``tokens_cte``."""
    return f"""
mm_b AS (SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n
         FROM (SELECT DISTINCT token FROM {tokens_cte})),
mm_k AS (SELECT token, n,
  list_transform(range(n // 4), lambda i: CAST('0x' || substr(hx, 8*i+7, 2) || substr(hx, 8*i+5, 2)
      || substr(hx, 8*i+3, 2) || substr(hx, 8*i+1, 2) AS BIGINT)) AS ks,
  CASE WHEN n % 4 = 0 THEN NULL ELSE CAST('0x'
      || CASE WHEN n % 4 >= 3 THEN substr(hx, 8*(n//4)+5, 2) ELSE '' END
      || CASE WHEN n % 4 >= 2 THEN substr(hx, 8*(n//4)+3, 2) ELSE '' END
      || substr(hx, 8*(n//4)+1, 2) AS BIGINT) END AS tail
  FROM mm_b),
mm_1 AS (SELECT token, n, tail, list_transform(ks, lambda x: {_mul('x', 3432918353)}) AS a FROM mm_k),
mm_2 AS (SELECT token, n, tail, list_transform(a, lambda x: {_rotl('x', 15)}) AS a FROM mm_1),
mm_3 AS (SELECT token, n, tail, list_transform(a, lambda x: {_mul('x', 461845907)}) AS a FROM mm_2),
mm_4 AS (SELECT token, n, tail,
  list_reduce(a, lambda h, x: ({_rotl('xor(h, x)', 13)} * 5 + 3864292196) % {_U32}, CAST(42 AS BIGINT)) AS h FROM mm_3),
mm_5 AS (SELECT token, xor(CASE WHEN tail IS NULL THEN h
  ELSE xor(h, {_mul(_rotl(_mul('tail', 3432918353), 15), 461845907)}) END, n) AS h FROM mm_4),
mm_6 AS (SELECT token, {_mul('xor(h, h >> 16)', 2246822507)} AS h FROM mm_5),
mm_7 AS (SELECT token, {_mul('xor(h, h >> 13)', 3266489909)} AS h FROM mm_6),
tb AS (SELECT token, CAST(xor(h, h >> 16) % 8 AS INTEGER) AS b8, CAST(xor(h, h >> 16) % 16 AS INTEGER) AS b16 FROM mm_7)"""


def _block(alias: str, width: int) -> str:
    return f"list_transform(range({width}), lambda i: CAST(len(list_filter(coalesce({alias}.bs, []), lambda x: x = i)) AS DOUBLE))"


def hashed_vector_sql(src: str) -> str:
    """CTEs ending in ``vec``: the rows of ``src`` plus ``f``, the 70-slot hashed vector.

    Rows of ``src`` must have non-null categoricals.
    """
    tail = ", ".join(f"CAST({_q(n)} AS DOUBLE)" for n in TAIL_NUMERIC)
    return f"""
tok AS (
  SELECT conn_id, 'p' AS col, unnest({tokens_sql('protocol_type')}) AS token FROM {src}
  UNION ALL SELECT conn_id, 's', unnest({tokens_sql('service')}) FROM {src}
  UNION ALL SELECT conn_id, 'f', unnest({tokens_sql('flag')}) FROM {src}),
{murmur_buckets_sql('tok')},
bl AS (SELECT conn_id, col, list(CASE WHEN col = 's' THEN b16 ELSE b8 END) AS bs
       FROM tok JOIN tb USING (token) GROUP BY conn_id, col),
vec AS (
  SELECT s.*, [CAST(s.duration AS DOUBLE)] || {_block('bp', 8)} || {_block('bsv', 16)} || {_block('bf', 8)}
         || [{tail}] AS f
  FROM {src} s
  LEFT JOIN bl bp ON bp.conn_id = s.conn_id AND bp.col = 'p'
  LEFT JOIN bl bsv ON bsv.conn_id = s.conn_id AND bsv.col = 's'
  LEFT JOIN bl bf ON bf.conn_id = s.conn_id AND bf.col = 'f')"""


LATEST_DETECTOR_SQL = "SELECT detector_id, threshold FROM detectors ORDER BY created_ts DESC, detector_id DESC LIMIT 1"


def nearest_sql(centres: str) -> str:
    """CTEs ending in ``nearest(conn_id, detector_id, cluster, score)`` over ``vec``."""
    return f"""
dist AS (SELECT v.conn_id, c.detector_id, c.cluster,
  list_sum(list_transform(range(1, len(c.center) + 1), lambda i: (v.f[i] - c.center[i]) * (v.f[i] - c.center[i]))) AS d
  FROM vec v CROSS JOIN {centres} c),
nearest AS (SELECT conn_id, detector_id, CAST(cluster AS INTEGER) AS cluster, d AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY detector_id, conn_id ORDER BY d, cluster) AS rn FROM dist) WHERE rn = 1)"""


def scored_latest_sql(one_rows_sql: str) -> str:
    """WITH-clause: ``src`` (valid rows, one per conn_id), ``vec``, ``det`` and ``nearest``
    for the latest saved detector."""
    return f"""WITH
src AS (SELECT * FROM ({one_rows_sql}) WHERE {VALID_SQL}),
{hashed_vector_sql('src')},
det AS ({LATEST_DETECTOR_SQL}),
cen AS (SELECT DISTINCT c.detector_id, c.cluster, c.center FROM detector_centers c JOIN det USING (detector_id)),
{nearest_sql('cen')}"""


def scored_all_detectors_sql(one_rows_sql: str) -> str:
    """WITH-clause like ``scored_latest_sql`` but for every saved detector."""
    return f"""WITH
src AS (SELECT * FROM ({one_rows_sql}) WHERE {VALID_SQL}),
{hashed_vector_sql('src')},
cen AS (SELECT DISTINCT detector_id, cluster, center FROM detector_centers),
{nearest_sql('cen')}"""


def keyed_uniform_sql(salt: str, key_sql: str, seed: int = 42) -> str:
    """u = first 8 hex digits of md5('<salt>:<seed>:' || key) / 2^32."""
    return f"(CAST('0x' || substr(md5('{salt}:{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0)"


def rates_sql(tp: str = "tp", tn: str = "tn", fp: str = "fp", fn: str = "fn") -> str:
    """The five detection rates, 0.0 on a zero denominator."""
    def r(num, den):
        return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"
    p = r(tp, f"{tp} + {fp}")
    rc = r(tp, f"{tp} + {fn}")
    return (
        f"{r(fp, f'{fp} + {tn}')} AS false_positive_rate, {r(f'{tp} + {tn}', f'{tp} + {tn} + {fp} + {fn}')} AS accuracy, "
        f"{p} AS precision, {rc} AS recall, "
        f"CASE WHEN ({p}) + ({rc}) = 0 THEN 0.0 ELSE 2.0 * ({p}) * ({rc}) / (({p}) + ({rc})) END AS f1"
    )


def confusion_sql(label: str = "label", flagged: str = "flagged") -> str:
    attack = f"({label} IS DISTINCT FROM 'normal.')"
    return (
        f"CAST(count(*) FILTER ({attack} AND {flagged}) AS BIGINT) AS tp, "
        f"CAST(count(*) FILTER (NOT {attack} AND NOT {flagged}) AS BIGINT) AS tn, "
        f"CAST(count(*) FILTER (NOT {attack} AND {flagged}) AS BIGINT) AS fp, "
        f"CAST(count(*) FILTER ({attack} AND NOT {flagged}) AS BIGINT) AS fn, "
        f"CAST(count(*) FILTER ({flagged}) AS BIGINT) AS anomaly"
    )
