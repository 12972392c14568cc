"""Every query with a reference SQL statement gives the same rows as DuckDB over the same tables.

Runs on the sf0.01 tables and on the odd copy (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

import oracle
from sextant.jobs import bayes, clustering, mobility, people, regression, streams, trees, words

CASES = [
    (mobility, "load_cell_log", mobility.LOAD_CELL_LOG_SQL),
    (mobility, "cell_log_quarantine", mobility.CELL_LOG_QUARANTINE_SQL),
    (mobility, "load_cell_sites", mobility.LOAD_CELL_SITES_SQL),
    (mobility, "cell_sites_quarantine", mobility.CELL_SITES_QUARANTINE_SQL),
    (mobility, "quarantine_summary", mobility.QUARANTINE_SUMMARY_SQL),
    (mobility, "dwell_time", mobility.DWELL_TIME_SQL),
    (mobility, "top_station", mobility.TOP_STATION_SQL),
    (mobility, "top_stations_per_phone", mobility.TOP_STATIONS_PER_PHONE_SQL),
    (mobility, "longest_stay", mobility.LONGEST_STAY_SQL),
    (mobility, "longest_stay_job", mobility.LONGEST_STAY_SQL),
    (mobility, "unplaced_phones", mobility.UNPLACED_PHONES_SQL),
    (mobility, "station_home_counts", mobility.STATION_HOME_COUNTS_SQL),
    (mobility, "open_visits", mobility.OPEN_VISITS_SQL),
    (mobility, "dwell_merge", mobility.DWELL_MERGE_SQL),
    (mobility, "dwell_by_arrival_day", mobility.DWELL_BY_ARRIVAL_DAY_SQL),
    (mobility, "late_arrivals", mobility.LATE_ARRIVALS_SQL),
    (words, "tokenize", words.TOKENIZE_SQL),
    (words, "word_count", words.WORD_COUNT_SQL),
    (words, "top_words", words.TOP_WORDS_SQL),
    (words, "word_count_job", words.WORD_COUNT_JOB_SQL),
    (people, "load_people_strings", people.LOAD_PEOPLE_STRINGS_SQL),
    (people, "load_people_typed", people.LOAD_PEOPLE_TYPED_SQL),
    (people, "people_quarantine", people.PEOPLE_QUARANTINE_SQL),
    (people, "people_names_job", people.PEOPLE_NAMES_SQL),
    (people, "people_records_job", people.PEOPLE_RECORDS_SQL),
    (people, "global_sum", people.GLOBAL_SUM_SQL),
    (people, "scale_by_broadcast", people.SCALE_BY_BROADCAST_SQL),
    (people, "tag_partition", people.TAG_PARTITION_SQL),
    (people, "sum_of_partition_max", people.SUM_OF_PARTITION_MAX_SQL),
    (bayes, "load_bayes_rows", bayes.LOAD_BAYES_ROWS_SQL),
    (bayes, "nb_train", bayes.NB_TRAIN_SQL),
    (bayes, "nb_predict", bayes.NB_PREDICT_SQL),
    (bayes, "nb_predict_vector", bayes.NB_PREDICT_VECTOR_SQL),
    (bayes, "nb_accuracy", bayes.NB_ACCURACY_SQL),
    (bayes, "filter_correct", bayes.FILTER_CORRECT_SQL),
    (bayes, "naive_bayes_job", bayes.NAIVE_BAYES_JOB_SQL),
    (regression, "load_regression_rows", regression.LOAD_REGRESSION_ROWS_SQL),
    (regression, "linreg_train", regression.LINREG_TRAIN_SQL),
    (regression, "linreg_predict", regression.LINREG_PREDICT_SQL),
    (regression, "linreg_mse", regression.LINREG_MSE_SQL),
    (regression, "least_squares_fit", regression.LEAST_SQUARES_FIT_SQL),
    (regression, "linear_regression_job", regression.LINEAR_REGRESSION_JOB_SQL),
    (clustering, "load_points", clustering.LOAD_POINTS_SQL),
    (clustering, "load_connection_features", clustering.LOAD_CONNECTION_FEATURES_SQL),
    (clustering, "label_counts", clustering.LABEL_COUNTS_SQL),
    (trees, "load_cover_rows", trees.LOAD_COVER_ROWS_SQL),
    (trees, "random_split", trees.RANDOM_SPLIT_SQL),
    (streams, "stream_lines", streams.STREAM_LINES_SQL),
    (streams, "stream_word_count", streams.STREAM_WORD_COUNT_SQL),
    (streams, "stream_restart", streams.STREAM_RESTART_SQL),
    (streams, "stream_word_count_job", streams.STREAM_WORD_COUNT_JOB_SQL),
    (streams, "stream_top_words", streams.STREAM_TOP_WORDS_SQL),
    (streams, "stream_dwell_time", streams.STREAM_DWELL_TIME_SQL),
    (streams, "stream_longest_stay", streams.STREAM_LONGEST_STAY_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, any_data, module, name, sql):
    df = getattr(module, name)(spark, any_data)
    oracle.assert_matches(df, any_data, sql)


def test_label_counts_order(spark, sf001):
    rows = clustering.label_counts(spark, sf001).collect()
    keys = [(-r["count"], r["label"]) for r in rows]
    assert keys == sorted(keys)


def test_top_words_ranks(spark, sf001):
    rows = words.top_words(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == 10
