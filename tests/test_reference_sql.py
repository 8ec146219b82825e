"""Every job with reference SQL returns what DuckDB computes independently."""

import os

import pytest

from netvigil.plans import data_quality, encoding, ingest, saved_detector, training
from netvigil.plans import data_quality_sql as dq
from netvigil.plans import encoding_sql as en
from netvigil.plans import ingest_sql as ing
from netvigil.plans import saved_detector_sql as sd
from netvigil.plans import training_sql as tr
from tests.reference import assert_same, duckdb_for

CASES = {
    "anomaly_score": (saved_detector.anomaly_score, sd.ANOMALY_SCORE_SQL),
    "center_lookup": (saved_detector.center_lookup, sd.CENTER_LOOKUP_SQL),
    "flag_anomaly": (saved_detector.flag_anomaly, sd.FLAG_ANOMALY_SQL),
    "filter_anomalies": (saved_detector.filter_anomalies, sd.FILTER_ANOMALIES_SQL),
    "anomaly_sample": (saved_detector.anomaly_sample, sd.ANOMALY_SAMPLE_SQL),
    "top_anomalies_per_cluster": (saved_detector.top_anomalies_per_cluster, sd.TOP_ANOMALIES_PER_CLUSTER_SQL),
    "anomaly_count": (saved_detector.anomaly_count, sd.ANOMALY_COUNT_SQL),
    "cluster_profile": (saved_detector.cluster_profile, sd.CLUSTER_PROFILE_SQL),
    "score_histogram": (saved_detector.score_histogram, sd.SCORE_HISTOGRAM_SQL),
    "anomaly_rate_by_hour": (saved_detector.anomaly_rate_by_hour, sd.ANOMALY_RATE_BY_HOUR_SQL),
    "detection_by_service": (saved_detector.detection_by_service, sd.DETECTION_BY_SERVICE_SQL),
    "percentile_threshold": (saved_detector.percentile_threshold_job, sd.PERCENTILE_THRESHOLD_SQL),
    "assign_cluster": (saved_detector.assign_cluster, sd.ASSIGN_CLUSTER_SQL),
    "attach_labels": (saved_detector.attach_labels, sd.ATTACH_LABELS_SQL),
    "confusion_matrix": (saved_detector.confusion_matrix, sd.CONFUSION_MATRIX_SQL),
    "detection_metrics": (saved_detector.detection_metrics, sd.DETECTION_METRICS_SQL),
    "write_report": (saved_detector.write_report, sd.WRITE_REPORT_SQL),
    "cluster_label_mix": (saved_detector.cluster_label_mix, sd.CLUSTER_LABEL_MIX_SQL),
    "metrics_by_attack_category": (saved_detector.metrics_by_attack_category, sd.METRICS_BY_ATTACK_CATEGORY_SQL),
    "threshold_sweep_metrics": (saved_detector.threshold_sweep_metrics, sd.THRESHOLD_SWEEP_METRICS_SQL),
    "rescore_after_label_fixes": (training.rescore_after_label_fixes, sd.RESCORE_AFTER_LABEL_FIXES_SQL),
    "score_with_saved_detector": (saved_detector.score_with_saved_detector, sd.SCORE_WITH_SAVED_DETECTOR_SQL),
    "detector_agreement": (saved_detector.detector_agreement, sd.DETECTOR_AGREEMENT_SQL),
    "clustering_cost": (saved_detector.clustering_cost, sd.CLUSTERING_COST_SQL),
    "cluster_centers": (saved_detector.cluster_centers, sd.CLUSTER_CENTERS_SQL),
    "center_projection": (saved_detector.center_projection, sd.CENTER_PROJECTION_SQL),
    "load_detector": (training.load_detector_job, sd.LOAD_DETECTOR_SQL),
    "save_detector": (training.save_detector_job, sd.SAVE_DETECTOR_SQL),
    "tokenize": (encoding.tokenize, en.TOKENIZE_SQL),
    "hash_encode": (encoding.hash_encode, en.HASH_ENCODE_SQL),
    "assemble_features": (encoding.assemble_features, en.ASSEMBLE_FEATURES_SQL),
    "feature_pipeline": (encoding.feature_pipeline, en.FEATURE_PIPELINE_SQL),
    "category_vocabulary": (encoding.category_vocabulary, en.CATEGORY_VOCABULARY_SQL),
    "string_index": (encoding.string_index, en.STRING_INDEX_SQL),
    "one_hot_encode": (encoding.one_hot_encode, en.ONE_HOT_ENCODE_SQL),
    "unseen_categories": (encoding.unseen_categories, en.UNSEEN_CATEGORIES_SQL),
    "hash_bucket_collisions": (encoding.hash_bucket_collisions, en.HASH_BUCKET_COLLISIONS_SQL),
    "train_test_split": (training.train_test_split, tr.TRAIN_TEST_SPLIT_SQL),
    "bernoulli_sample": (training.bernoulli_sample, tr.BERNOULLI_SAMPLE_SQL),
    "feature_quality_report": (data_quality.feature_quality_report, dq.FEATURE_QUALITY_REPORT_SQL),
    "duplicate_delivery_report": (data_quality.duplicate_delivery_report, dq.DUPLICATE_DELIVERY_REPORT_SQL),
    "label_categories": (data_quality.label_categories, dq.LABEL_CATEGORIES_SQL),
    "row_count": (data_quality.row_count, dq.ROW_COUNT_SQL),
    "late_arrival_report": (data_quality.late_arrival_report, dq.LATE_ARRIVAL_REPORT_SQL),
    "apply_label_fixes": (data_quality.apply_label_fixes, dq.APPLY_LABEL_FIXES_SQL),
    "upsert_traffic": (data_quality.upsert_traffic, dq.UPSERT_TRAFFIC_SQL),
    "binarize_label": (data_quality.binarize_label, dq.BINARIZE_LABEL_SQL),
    "bind_schema": (ingest.bind_schema, ing.BIND_SCHEMA_SQL),
    "evaluate": (saved_detector.evaluate_tables, sd.EVALUATE_SQL),
    "ingest_connection_csv": (ingest.ingest_connection_csv, ing.INGEST_CONNECTION_CSV_SQL),
    "quarantine_bad_lines": (ingest.quarantine_bad_lines, ing.QUARANTINE_BAD_LINES_SQL),
    "csv_file_report": (ingest.csv_file_report, ing.CSV_FILE_REPORT_SQL),
    "score_csv_files": (ingest.score_csv_files, ing.SCORE_CSV_FILES_SQL),
    "evaluate_csv_files": (ingest.evaluate_csv_files, ing.EVALUATE_CSV_FILES_SQL),
}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), sql, duckdb_for(data_dir))
