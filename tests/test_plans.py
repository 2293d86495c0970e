"""Plan checks: no Python evaluation, pruned scans, one scan for multi-dimension profiles."""

import pytest

from tallyframe.plans import ontario, players, prices, toronto, words


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [words.word_counts, words.word_frequency_buckets, words.top_words, toronto.toronto_case_profile,
           ontario.ontario_case_dashboard, ontario.ontario_weekly_cases_by_city, players.valuation_ranking,
           prices.dates_by_high, prices.typed_daily_prices]


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_word_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(words.word_counts(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text or "struct<line:string" in text
    assert "received_at" not in text


def test_profile_scans_once_and_pushes_header_filter(spark, data_root):
    df = ontario.ontario_case_profile(spark, f"{data_root}/sf0.01")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 1
    assert "GreaterThan(line_no,1)" in text


def test_each_line_is_parsed_once(spark, data_root):
    df = ontario.ontario_case_profile(spark, f"{data_root}/sf0.01")
    text = df._jdf.queryExecution().executedPlan().toString()
    # the quote-parity cut appears in one projection, not again in a pushed-down filter
    assert text.count("array_join(transform(split(") == 1


def test_word_counts_shuffle_once(spark, data_root):
    text = plan_text(words.word_counts(spark, f"{data_root}/sf0.01"))
    assert text.count("Exchange") == 1


def test_words_per_document_are_counted_after_the_shuffle_only(spark, data_root):
    """Before it, a task would hold nearly every word of its lines in memory."""
    text = plan_text(words.word_counts_by_document(spark, f"{data_root}/sf0.01"))
    assert text.count("Exchange") == 1
    assert "Aggregate" in text.split("Exchange")[0] and "Aggregate" not in text.split("Exchange")[1]


PURE = [words.word_counts, words.top_words, words.approx_word_frequencies, words.approx_heavy_words,
        toronto.toronto_cases_by_area, ontario.city_share_of_total, ontario.ontario_case_dashboard,
        ontario.ontario_outcome_share_by_age_group, players.nationality_value_share, players.valuation_ranking,
        prices.high_frequency_buckets, prices.approx_high_quantiles]


@pytest.mark.parametrize("job", PURE, ids=[q.__name__ for q in PURE])
def test_no_cross_joins(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.01")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
