"""Reference SQL (DuckDB) for the keyed split and sample."""

from __future__ import annotations

from netvigil.plans.hashed_sql import keyed_uniform_sql

TRAIN_TEST_SPLIT_SQL = f"""
SELECT DISTINCT conn_id, CASE WHEN {keyed_uniform_sql('split', 'conn_id')} < 0.6 THEN 'train' ELSE 'test' END AS side
FROM conn_records"""

BERNOULLI_SAMPLE_SQL = f"""
SELECT DISTINCT conn_id FROM conn_records
WHERE {keyed_uniform_sql('split', 'conn_id')} < 0.6 AND {keyed_uniform_sql('sample', 'conn_id')} < 0.1"""
