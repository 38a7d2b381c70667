"""Each job equals its reference SQL (DuckDB over the same tables)."""

import pytest

from cohortlens.plans import (attendance_jobs, decision_jobs, drift_jobs, feature_jobs, history_jobs, notes_jobs, outreach_jobs,
                              record_jobs)
from conftest import sf_dir
from oracle import assert_same, duck

CASES = [
    (attendance_jobs, n, k) for n, k in [
        ("attendance_summary", None), ("attendance_quantiles", None), ("attendance_moments", None),
        ("attendance_threshold_shares", None), ("semester_means", ["student_id", "semester"]),
        ("semester_decline", None), ("subject_means", ["student_id", "subject"]), ("subject_spread", None),
        ("semester_volatility", None), ("series_positions", ["log_id"]), ("attendance_trend", None),
        ("low_attendance_streak", None), ("low_streak_runs", None), ("early_vs_recent", None),
        ("rolling_drop", None), ("mid_series_dip", None), ("disengaging_students", None)]
] + [
    (record_jobs, n, k) for n, k in [
        ("input_shapes", ["table_name"]), ("grade_row_stats", None), ("grade_trend", None),
        ("failing_grade_count", None), ("warning_band_count", None), ("attendance_row_stats", None),
        ("grade_attendance_interactions", None), ("record_features", None), ("category_codes", None),
        ("align_columns", None), ("median_impute", None), ("robust_scale", None),
        ("class_weights", ["dropout_risk"]), ("validate_students", None)]
] + [
    (notes_jobs, n, k) for n, k in [
        ("notes_concat", None), ("keyword_hits", None), ("text_lengths", None), ("lexical_diversity", None),
        ("text_emphasis", None), ("note_stats", None), ("notes_sentiment", None),
        ("ngram_terms", ["student_id", "term"]), ("term_vocabulary", ["term"]),
        ("tfidf_weights", ["student_id", "term"]), ("validate_notes", ["note_id"])]
] + [
    (feature_jobs, n, k) for n, k in [
        ("attach_features", None), ("cross_features", None), ("validate_attendance", ["log_id"])]
] + [
    (drift_jobs, "training_drift", ["column_name"]), (history_jobs, "student_history", ["student_id", "month"]),
    (outreach_jobs, "outreach_gains", ["capacity_percent"]), (outreach_jobs, "keyword_candidates", ["term"])
] + [
    (decision_jobs, n, k) for n, k in [
        ("confident_rows", None), ("append_pseudo_labels", None), ("fold_average", ["student_id", "model"]),
        ("cv_score", ["model"]), ("macro_f1", ["model"]), ("blend_mean", None), ("blend_weighted", None),
        ("predict_class", ["student_id", "model", "fold"]), ("reweight_classes", None),
        ("tune_multipliers", ["medium_multiplier", "high_multiplier"]), ("submission_write", None),
        ("label_distribution", ["dropout_risk"]), ("stack_features", None), ("model_scoreboard", ["name", "fold"]),
        ("evaluation_report", ["class_name"]), ("group_error_rates", ["attribute", "group_value"]), ("intervention_watchlist", None)]
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, key, scale):
    root = sf_dir(scale)
    got = getattr(module, name)(spark, root)
    expected = duck(root, getattr(module, name.upper() + "_SQL"))
    assert_same(got, expected, key or ["student_id"])
