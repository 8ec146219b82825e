"""Reference SQL (DuckDB) for the encoding jobs."""

from __future__ import annotations

from netvigil.plans.hashed_sql import (
    RECORDS_ONE_SQL, TRAFFIC_ONE_SQL, VALID_SQL, hashed_vector_sql, murmur_buckets_sql, tokens_sql,
)

TOKENIZE_SQL = f"""
SELECT conn_id, {tokens_sql('protocol_type')} AS protocol_tokens, {tokens_sql('service')} AS service_tokens,
       {tokens_sql('flag')} AS flag_tokens FROM ({TRAFFIC_ONE_SQL})"""

HASH_ENCODE_SQL = f"""WITH
src AS (SELECT conn_id, protocol_type, service, flag FROM ({TRAFFIC_ONE_SQL})),
tok AS (
  SELECT conn_id, 'p' AS col, unnest({tokens_sql('protocol_type')}) AS token FROM src
  UNION ALL SELECT conn_id, 's', unnest({tokens_sql('service')}) FROM src
  UNION ALL SELECT conn_id, 'f', unnest({tokens_sql('flag')}) FROM src),
{murmur_buckets_sql('tok')},
bl AS (SELECT conn_id, col, list(CASE WHEN col = 's' THEN b16 ELSE b8 END) AS bs
       FROM tok JOIN tb USING (token) GROUP BY conn_id, col)
SELECT s.conn_id,
  CASE WHEN s.protocol_type IS NULL THEN NULL ELSE list_transform(range(8), lambda i: CAST(len(list_filter(coalesce(bp.bs, []), lambda x: x = i)) AS DOUBLE)) END AS protocol_vec,
  CASE WHEN s.service IS NULL THEN NULL ELSE list_transform(range(16), lambda i: CAST(len(list_filter(coalesce(bsv.bs, []), lambda x: x = i)) AS DOUBLE)) END AS service_vec,
  CASE WHEN s.flag IS NULL THEN NULL ELSE list_transform(range(8), lambda i: CAST(len(list_filter(coalesce(bf.bs, []), lambda x: x = i)) AS DOUBLE)) END AS flag_vec
FROM src s
LEFT JOIN bl bp ON bp.conn_id = s.conn_id AND bp.col = 'p'
LEFT JOIN bl bsv ON bsv.conn_id = s.conn_id AND bsv.col = 's'
LEFT JOIN bl bf ON bf.conn_id = s.conn_id AND bf.col = 'f'"""

ASSEMBLE_FEATURES_SQL = f"""WITH
src AS (SELECT * FROM ({RECORDS_ONE_SQL}) WHERE {VALID_SQL}),
{hashed_vector_sql('src')}
SELECT conn_id, f AS features FROM vec"""

FEATURE_PIPELINE_SQL = f"""WITH
src AS (SELECT * FROM ({TRAFFIC_ONE_SQL}) WHERE {VALID_SQL}),
{hashed_vector_sql('src')}
SELECT conn_id, f AS features FROM vec"""

_VALUES = """
  SELECT conn_id, 'protocol_type' AS column_name, protocol_type AS value FROM {src}
  UNION ALL SELECT conn_id, 'service', service FROM {src}
  UNION ALL SELECT conn_id, 'flag', flag FROM {src}"""

_VOCAB = f"""
rec AS (SELECT * FROM ({RECORDS_ONE_SQL}) WHERE {VALID_SQL}),
rv AS ({_VALUES.format(src='rec')}),
voc AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows,
               CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS index
        FROM rv GROUP BY column_name, value),
vsize AS (SELECT column_name, CAST(count(*) AS INTEGER) AS v FROM voc GROUP BY column_name),
tra AS (SELECT * FROM ({TRAFFIC_ONE_SQL}) WHERE {VALID_SQL}),
idx AS (SELECT t.conn_id,
          coalesce(p.index, (SELECT v FROM vsize WHERE column_name = 'protocol_type')) AS protocol_index,
          coalesce(s.index, (SELECT v FROM vsize WHERE column_name = 'service')) AS service_index,
          coalesce(f.index, (SELECT v FROM vsize WHERE column_name = 'flag')) AS flag_index
        FROM tra t
        LEFT JOIN voc p ON p.column_name = 'protocol_type' AND p.value = t.protocol_type
        LEFT JOIN voc s ON s.column_name = 'service' AND s.value = t.service
        LEFT JOIN voc f ON f.column_name = 'flag' AND f.value = t.flag)"""

CATEGORY_VOCABULARY_SQL = f"WITH {_VOCAB}\nSELECT column_name, value, rows, index FROM voc"

STRING_INDEX_SQL = f"WITH {_VOCAB}\nSELECT conn_id, protocol_index, service_index, flag_index FROM idx"


def _one_hot(col: str, name: str) -> str:
    return (
        f"list_transform(range((SELECT v FROM vsize WHERE column_name = '{name}') - 1), "
        f"lambda i: CASE WHEN i = {col} THEN 1.0 ELSE 0.0 END)"
    )


ONE_HOT_ENCODE_SQL = f"""WITH {_VOCAB}
SELECT conn_id, {_one_hot('protocol_index', 'protocol_type')} AS protocol_vec,
       {_one_hot('service_index', 'service')} AS service_vec, {_one_hot('flag_index', 'flag')} AS flag_vec FROM idx"""

UNSEEN_CATEGORIES_SQL = f"""WITH
rec AS (SELECT * FROM ({RECORDS_ONE_SQL}) WHERE {VALID_SQL}),
tra AS (SELECT * FROM ({TRAFFIC_ONE_SQL}) WHERE {VALID_SQL}),
known AS (SELECT DISTINCT column_name, value FROM ({_VALUES.format(src='rec')})),
seen AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM ({_VALUES.format(src='tra')}) GROUP BY ALL)
SELECT column_name, value, rows FROM seen ANTI JOIN known USING (column_name, value)"""

HASH_BUCKET_COLLISIONS_SQL = f"""WITH
stored AS (SELECT row_number() OVER () AS rid, * FROM (
  SELECT protocol_type, service, flag FROM conn_records UNION ALL SELECT protocol_type, service, flag FROM conn_traffic)),
tok AS (
  SELECT rid, 'protocol_type' AS column_name, unnest({tokens_sql('protocol_type')}) AS token FROM stored
  UNION ALL SELECT rid, 'service', unnest({tokens_sql('service')}) FROM stored
  UNION ALL SELECT rid, 'flag', unnest({tokens_sql('flag')}) FROM stored),
{murmur_buckets_sql('tok')},
tk AS (SELECT t.rid, t.column_name, t.token, CASE WHEN t.column_name = 'service' THEN b.b16 ELSE b.b8 END AS bucket
       FROM tok t JOIN tb b USING (token)),
per AS (SELECT column_name, bucket, list_sort(list(DISTINCT token)) AS tokens, CAST(count(DISTINCT rid) AS BIGINT) AS rows
        FROM tk GROUP BY column_name, bucket)
SELECT column_name, bucket, tokens, rows FROM per WHERE len(tokens) >= 2"""
