"""Each job against its DuckDB reference SQL on the sf0.01 tables."""

import datetime
import decimal
import math

import os

import duckdb
import pytest

from tallyframe.plans import case_trends, keywords, ontario, players, prices, reports, risk, surveillance, toronto, word_pairs, words

TABLES = ["text_lines", "toronto_case_lines", "ontario_case_lines", "player_lines", "price_lines", "report_texts"]

CASES = [
    (words.word_counts, words.WORD_COUNTS_SQL),
    (words.word_frequency_buckets, words.WORD_FREQUENCY_BUCKETS_SQL),
    (words.avg_word_length_by_initial, words.AVG_WORD_LENGTH_BY_INITIAL_SQL),
    (words.word_counts_by_document, words.WORD_COUNTS_BY_DOCUMENT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.stripped_tokens, words.STRIPPED_TOKENS_SQL),
    (words.token_initial_length, words.TOKEN_INITIAL_LENGTH_SQL),
    (words.write_key_value_text, words.WRITE_KEY_VALUE_TEXT_SQL),
    (toronto.toronto_cases_by_area_outcome, toronto.TORONTO_CASES_BY_AREA_OUTCOME_SQL),
    (toronto.toronto_case_profile, toronto.TORONTO_CASE_PROFILE_SQL),
    (toronto.toronto_case_labels, toronto.TORONTO_CASE_LABELS_SQL),
    (toronto.toronto_line_quarantine, toronto.TORONTO_LINE_QUARANTINE_SQL),
    (toronto.toronto_weekly_outcomes, toronto.TORONTO_WEEKLY_OUTCOMES_SQL),
    (words.word_frequency_bucket_rows, words.WORD_FREQUENCY_BUCKET_ROWS_SQL),
    (ontario.ontario_report_text, ontario.ONTARIO_REPORT_TEXT_SQL),
    (ontario.ontario_cases_by_city, ontario.ONTARIO_CASES_BY_CITY_SQL),
    (ontario.ontario_case_profile, ontario.ONTARIO_CASE_PROFILE_SQL),
    (ontario.ontario_case_dashboard, ontario.ONTARIO_CASE_DASHBOARD_SQL),
    (ontario.percent_text_by_city, ontario.PERCENT_TEXT_SQL),
    (ontario.ontario_outcome_share_by_age_group, ontario.ONTARIO_OUTCOME_SHARE_BY_AGE_GROUP_SQL),
    (ontario.ontario_weekly_cases_by_city, ontario.ONTARIO_WEEKLY_CASES_BY_CITY_SQL),
    (ontario.read_ontario_cases, ontario.READ_ONTARIO_CASES_SQL),
    (ontario.ontario_line_quarantine, ontario.ONTARIO_LINE_QUARANTINE_SQL),
    (ontario.ontario_latest_case_lines, ontario.ONTARIO_LATEST_CASE_LINES_SQL),
    (players.valuation_including_zero, players.VALUATION_INCLUDING_ZERO_SQL),
    (players.valuation_ranking, players.VALUATION_RANKING_SQL),
    (players.nationality_value_share, players.NATIONALITY_VALUE_SHARE_SQL),
    (players.player_value_thousands, players.PLAYER_VALUE_THOUSANDS_SQL),
    (players.mean_player_age_by_nationality, players.MEAN_PLAYER_AGE_BY_NATIONALITY_SQL),
    (prices.dates_by_high, prices.DATES_BY_HIGH_SQL),
    (prices.high_frequency_buckets, prices.HIGH_FREQUENCY_BUCKETS_SQL),
    (prices.dates_joined_by_high, prices.DATES_JOINED_BY_HIGH_SQL),
    (reports.case_dashboard_job, reports.CASE_DASHBOARD_JOB_SQL),
    (reports.bucket_report_members, reports.PARSE_BUCKET_REPORTS_SQL),
    (prices.typed_daily_prices, prices.TYPED_DAILY_PRICES_SQL),
    (prices.price_line_quarantine, prices.PRICE_LINE_QUARANTINE_SQL),
    (ontario.read_ontario_cases_legacy, ontario.READ_ONTARIO_CASES_LEGACY_SQL),
    (ontario.ontario_parse_disagreements, ontario.ONTARIO_PARSE_DISAGREEMENTS_SQL),
    (ontario.ontario_report_job, ontario.ONTARIO_REPORT_JOB_SQL),
    (keywords.document_keywords, keywords.DOCUMENT_KEYWORDS_SQL),
    (reports.report_changes, reports.REPORT_CHANGES_SQL),
    (risk.ticker_risk_report, risk.TICKER_RISK_REPORT_SQL),
    (case_trends.ontario_daily_trend, case_trends.ONTARIO_DAILY_TREND_SQL),
    (case_trends.ontario_case_history, case_trends.ONTARIO_CASE_HISTORY_SQL),
    (word_pairs.word_pair_associations, word_pairs.WORD_PAIR_ASSOCIATIONS_SQL),
    (toronto.toronto_severity_by_age_group, toronto.TORONTO_SEVERITY_SQL),
    (surveillance.ontario_extract_audit, surveillance.ONTARIO_EXTRACT_AUDIT_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(it):
    return sorted((tuple(norm(x) for x in r) for r in it), key=repr)


def _compare(spark, folder, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    assert rows(job(spark, folder).collect()) == rows(con.execute(sql).fetchall())


# Jobs whose input handling differs most on dirty rows (NULL lines, repeats, broken fields).
DIRTY = [(toronto.toronto_case_profile, toronto.TORONTO_CASE_PROFILE_SQL),
         (ontario.ontario_line_quarantine, ontario.ONTARIO_LINE_QUARANTINE_SQL),
         (players.player_value_thousands, players.PLAYER_VALUE_THOUSANDS_SQL),
         (prices.price_line_quarantine, prices.PRICE_LINE_QUARANTINE_SQL),
         (words.word_counts, words.WORD_COUNTS_SQL),
         (word_pairs.word_pair_associations, word_pairs.WORD_PAIR_ASSOCIATIONS_SQL),
         (toronto.toronto_severity_by_age_group, toronto.TORONTO_SEVERITY_SQL),
         (surveillance.ontario_extract_audit, surveillance.ONTARIO_EXTRACT_AUDIT_SQL)]


@pytest.mark.parametrize("job,sql", DIRTY, ids=[c[0].__name__ for c in DIRTY])
def test_job_matches_reference_sql_on_dirty_tables(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no table folder with dirty rows")
    _compare(spark, folder, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql):
    sf = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    assert rows(job(spark, sf).collect()) == rows(con.execute(sql).fetchall())


def test_prices_sorted_order(spark, data_root):
    got = [(r.symbol, r.high, r.trade_date) for r in prices.prices_sorted(spark, f"{data_root}/sf0.01").collect()]
    assert got == sorted(got)


@pytest.mark.parametrize("job", [words.approx_distinct_words])
def test_distinct_words_within_five_percent(spark, data_root, job):
    sf = f"{data_root}/sf0.01"
    exact = {r.file_name: r.k for r in words.explode_words(
        words.tables.text_lines(spark, sf), keep=("file_name",)).groupBy("file_name")
        .agg(words.F.countDistinct("word").alias("k")).collect()}
    got = {r.file_name: r.approx_words for r in job(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_words_bounds(spark, data_root):
    sf = f"{data_root}/sf0.01"
    counts = {r.word: r.n for r in words.word_counts(spark, sf).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_n for r in words.approx_heavy_words(spark, sf).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(est - counts[w]) <= 0.0005 * total for w, est in got.items())


def test_approx_medians_rank_bound(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = {r.nationality: (r.players, r.approx_median_k) for r in players.approx_median_value_by_nationality(spark, sf).collect()}
    vals = {}
    kept = players.priced(players._records(spark, sf)).where("status = 'ok'")
    for r in kept.select("nationality", "amount_k").collect():
        vals.setdefault(r.nationality, []).append(float(r.amount_k))
    for nat, (n, med) in got.items():
        v = sorted(vals[nat])
        assert n == len(v)
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, x in enumerate(v) if x == med]
        assert any(abs(rk - target) <= slack for rk in ranks)


def test_high_quartiles_rank_bound(spark, data_root):
    sf = f"{data_root}/sf0.01"
    highs = {}
    for r in prices.daily_highs(prices.tables.price_lines(spark, sf)).collect():
        highs.setdefault(r.symbol, []).append(r.high)
    for r in prices.approx_high_quantiles(spark, sf).collect():
        v = sorted(highs[r.symbol])
        assert r.days == len(v)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert any(abs(rk - target) <= max(1, 0.01 * len(v)) for rk in ranks)


def test_word_frequency_estimates_bound(spark, data_root):
    sf = f"{data_root}/sf0.01"
    counts = {r.word: r.n for r in words.word_counts(spark, sf).collect()}
    total = sum(counts.values())
    est = {r.word: r.est_n for r in words.approx_word_frequencies(spark, sf).collect()}
    assert set(est) == set(counts)
    assert all(est[w] >= n for w, n in counts.items())
    within = sum(1 for w, n in counts.items() if est[w] - n <= 0.001 * total)
    assert within >= 0.99 * len(counts)
