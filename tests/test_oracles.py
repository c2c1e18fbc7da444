"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import os

import pytest

from flowlens.operators import equal_measurements, evaluation, labels, monitoring, profiling, serving_log, slot_drift, splits, thresholds
from flowlens.plans import audit, draws, labelling, monitor, quality, serving, split_jobs
from tests.conftest import assert_same, duck

CASES = [
    ("class_distribution", quality.class_distribution, profiling.CLASS_DISTRIBUTION_SQL, ["rank"]),
    ("imbalance_check", quality.imbalance_check, profiling.IMBALANCE_CHECK_SQL, ["dominant_label"]),
    ("missing_value_profile", quality.missing_value_profile, profiling.MISSING_VALUE_PROFILE_SQL, ["rank"]),
    ("duplicate_profile", quality.duplicate_profile, profiling.DUPLICATE_PROFILE_SQL, ["rows"]),
    ("low_cardinality_columns", quality.low_cardinality_columns, profiling.LOW_CARDINALITY_COLUMNS_SQL, ["rank"]),
    ("infinity_profile", quality.infinity_profile, profiling.INFINITY_PROFILE_SQL, ["rank", "column"]),
    ("max_abs_finite", quality.max_abs_finite, profiling.MAX_ABS_FINITE_SQL, ["max_abs"]),
    ("shard_row_counts", quality.shard_row_counts, profiling.SHARD_ROW_COUNTS_SQL, ["source_file"]),
    ("unmapped_labels", labelling.unmapped_labels, labels.UNMAPPED_LABELS_SQL, ["label"]),
    ("label_index", labelling.label_index, labels.LABEL_INDEX_SQL, ["label_idx"]),
    ("confusion_matrix", serving.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL, ["model", "actual", "predicted"]),
    ("split_scores", serving.split_scores, evaluation.SPLIT_SCORES_SQL, ["model"]),
    ("macro_f1_declared_vs_observed", serving.macro_f1_declared_vs_observed,
     evaluation.MACRO_F1_DECLARED_VS_OBSERVED_SQL, ["model"]),
    ("benign_fpr", serving.benign_fpr, evaluation.BENIGN_FPR_SQL, ["model"]),
    ("mean_attack_probability", serving.mean_attack_probability, evaluation.MEAN_ATTACK_PROBABILITY_SQL, ["model"]),
    ("recent_predictions", serving.recent_predictions, serving_log.RECENT_PREDICTIONS_SQL, ["model", "recency"]),
    ("recent_summary", serving.recent_summary, serving_log.RECENT_SUMMARY_SQL, ["model"]),
    ("prediction_log_entries", serving.prediction_log_entries, serving_log.PREDICTION_LOG_ENTRIES_SQL, ["entry_id"]),
    ("model_agreement", serving.model_agreement, serving_log.MODEL_AGREEMENT_SQL, ["row_index"]),
    ("alert_rate", monitor.alert_rate, monitoring.ALERT_RATE_SQL, ["events"]),
    ("prediction_distribution", monitor.prediction_distribution, monitoring.PREDICTION_DISTRIBUTION_SQL, ["prediction"]),
    ("attack_spike", monitor.attack_spike, monitoring.ATTACK_SPIKE_SQL, ["status"]),
    ("risk_level", monitor.risk_level, monitoring.RISK_LEVEL_SQL, ["seq"]),
    ("split_overlap", split_jobs.split_overlap, splits.SPLIT_OVERLAP_SQL, ["split_a", "split_b"]),
    ("split_coverage", split_jobs.split_coverage, splits.SPLIT_COVERAGE_SQL, ["listed"]),
    ("binarize_label", labelling.binarize_label, labelling.BINARIZE_LABEL_SQL, ["source_file", "line_no"]),
    ("filter_by_class", labelling.filter_by_class, labelling.FILTER_BY_CLASS_SQL, ["subset"]),
    ("merge_rare_classes", labelling.merge_rare_classes, labelling.MERGE_RARE_CLASSES_SQL, ["group"]),
    ("proportional_downsample", draws.proportional_downsample, draws.PROPORTIONAL_DOWNSAMPLE_SQL, ["label"]),
    ("stratified_holdout", draws.stratified_holdout, draws.STRATIFIED_HOLDOUT_SQL, ["class"]),
    ("stratified_three_way", draws.stratified_three_way, draws.STRATIFIED_THREE_WAY_SQL, ["class"]),
    ("stratified_kfold", draws.stratified_kfold, draws.STRATIFIED_KFOLD_SQL, ["class", "fold"]),
    ("check_split_sanity", split_jobs.check_split_sanity, split_jobs.CHECK_SPLIT_SANITY_SQL, ["check"]),
    ("apply_frozen_split", split_jobs.apply_frozen_split, split_jobs.APPLY_FROZEN_SPLIT_SQL, ["split", "source_file", "line_no"]),
    ("median_impute", split_jobs.median_impute, split_jobs.MEDIAN_IMPUTE_SQL, ["position"]),
    ("standard_scale", split_jobs.standard_scale, split_jobs.STANDARD_SCALE_SQL, ["position"]),
    ("balanced_class_weights", split_jobs.balanced_class_weights, split_jobs.BALANCED_CLASS_WEIGHTS_SQL, ["class"]),
    ("feature_drift", monitor.feature_drift, monitor.FEATURE_DRIFT_SQL, ["position"]),
    ("running_monitor", monitor.running_monitor, monitor.RUNNING_MONITOR_SQL, ["seq"]),
    ("sanitize_non_finite", quality.sanitize_non_finite, quality.SANITIZE_NON_FINITE_SQL, ["source_file", "line_no"]),
    ("class_probabilities", serving.class_probabilities, serving.CLASS_PROBABILITIES_SQL, ["entry_id"]),
    ("shard_label_mix", quality.shard_label_mix, quality.SHARD_LABEL_MIX_SQL, ["source_file", "label"]),
    ("model_calibration", serving.model_calibration, serving.MODEL_CALIBRATION_SQL, ["model", "band"]),
    ("encode_labels", labelling.encode_labels, labelling.ENCODE_LABELS_SQL, ["source_file", "line_no"]),
    ("label_conflicts", quality.label_conflicts, equal_measurements.LABEL_CONFLICTS_SQL, ["source_file", "line_no"]),
    ("split_leakage", split_jobs.split_leakage, equal_measurements.SPLIT_LEAKAGE_SQL, ["split", "source_file", "line_no"]),
    ("slot_drift", monitor.slot_drift, slot_drift.SLOT_DRIFT_SQL, ["model", "position"]),
    ("detection_threshold_curve", serving.detection_threshold_curve, thresholds.DETECTION_THRESHOLD_CURVE_SQL, ["threshold"]),
    ("audit_inputs", audit.audit_inputs, audit.AUDIT_INPUTS_SQL, ["check"]),
    ("decode_labels", labelling.decode_labels, labelling.DECODE_LABELS_SQL, ["source_file", "line_no"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, keys):
    root = os.path.join(data_dir, folder)
    expected = duck(root).execute(sql).df()
    assert_same(job(spark, root).select(*expected.columns), expected, keys)
