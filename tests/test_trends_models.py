"""Keywords, case history, risk figures, report changes, field counts and the value model on small rows."""

import datetime

import numpy as np
import pytest

from conftest import lines_df
from tallyframe.__main__ import main
from tallyframe.plans import case_trends, jobs, keywords, player_model, reports, risk


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def day(n, month=1):
    return datetime.date(2021, month, n)


def test_keywords_prefer_words_of_few_documents(spark):
    lines = spark.createDataFrame([("a", "the cat, the cat the"), ("a", None), ("b", "the dog?"), ("c", "...")], "file_name string, line string")
    got = [tuple(r)[:4] for r in keywords.keywords(lines, k=1).orderBy("file_name").collect()]
    assert got == [("a", 1, "cat", 2), ("b", 1, "dog", 1)]


def extract(spark, date, outcomes):
    body = [(k + 2, f"{case},,,,,,,,{outcome}") for k, (case, outcome) in enumerate(outcomes)]
    return lines_df(spark, [(1, "header"), *body], f"ontario/{date}.csv")


def test_history_is_the_same_in_any_order_and_after_a_repeated_load(spark, scratch):
    first, second, third = (extract(spark, f"2021-01-0{d}", cases) for d, cases in (
        (1, [(7, "ill"), (8, "ill")]), (2, [(7, "well")]), (3, [(7, "ill"), (8, "ill"), ("x", "ill")])))
    for k, load in enumerate((third, first, second, first)):
        got = case_trends.load_history(spark, load, f"{scratch}/seen", f"{scratch}/history-{k}")
        if k >= 2:
            assert rows(got.na.fill("")) == sorted([
                (7, "ill", day(1), day(2)), (7, "well", day(2), day(3)), (7, "ill", day(3), None), (8, "ill", day(1), None)])
    assert spark.read.parquet(f"{scratch}/seen").count() == 5


def test_daily_trend_fills_days_and_takes_the_latest_version(spark):
    def case(row_id, reported, city):
        return ",".join([str(row_id), "", reported] + [""] * 10 + [city])

    lines = lines_df(spark, [(1, "header"), (2, case(1, "2021-01-09", "A")), (3, case(1, "2021-01-01", "A")),
                             (4, case(2, "2021-01-03", "A")), (5, case(3, "2021-01-03", "B")), (6, case(4, "soon", "B"))])
    assert rows(case_trends.daily_trend(lines)) == [
        ("A", day(1), 1, 1, 1.0), ("A", day(2), 0, 1, 0.5), ("A", day(3), 1, 2, pytest.approx(2 / 3)),
        ("B", day(1), 0, 0, 0.0), ("B", day(2), 0, 0, 0.0), ("B", day(3), 1, 1, pytest.approx(1 / 3))]


def test_risk_figures(spark):
    prices = spark.createDataFrame([("X", day(d), p) for d, p in ((1, 10.0), (2, 20.0), (3, 5.0), (4, 10.0))] + [("Y", day(1), 1.0), ("Y", day(2), 2.0)],
                                   "symbol string, day date, price double")
    (got,) = risk.risk_figures(prices).collect()
    assert got[:3] == ("X", 4, 0.0) and got["max_drawdown"] == 0.75 and got["beta"] == pytest.approx(1.0)
    assert got["volatility"] == pytest.approx(np.std([1.0, -0.75, 1.0], ddof=1))


def test_report_changes_cross_days_and_ties(spark):
    at = datetime.datetime
    data = [(1, "S", at(2021, 1, 1, 8), "2\t, a, b"), (3, "S", at(2021, 1, 1, 9), "2\t, a<>5\t, c"), (2, "S", at(2021, 1, 1, 9), "1\t, a"),
            (4, "S", at(2021, 1, 5), "5\t, c"), (5, "T", at(2021, 1, 2), "1\t, a")]
    table = spark.createDataFrame(data, "report_id bigint, section string, created_at timestamp_ntz, body string")
    assert rows(reports.category_changes(table)) == [
        (2, "S", "a", 2, 1, -1), (2, "S", "b", 2, 0, -2), (3, "S", "a", 1, 2, 1), (3, "S", "c", 0, 5, 5),
        (4, "S", "a", 2, 0, -2), (4, "S", "c", 5, 5, 0)]


def test_count_fields_with_and_without_header(spark, scratch):
    for name, text in (("headed", "h,h,h\n"), ("bare", "")):
        spark.createDataFrame([(text + "a,,x\na,,x\nb\na,,",)], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    want = [("a", "", 1), ("a", "x", 2)]
    assert rows(jobs.count_fields(spark, f"{scratch}/headed", f"{scratch}/one", 0, 2)) == want
    assert main(["count-fields", "--no-header", f"{scratch}/bare", f"{scratch}/two", "0", "2"]) == 0
    assert rows(spark.read.parquet(f"{scratch}/two")) == want
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.count_fields(spark, f"{scratch}/bare", f"{scratch}/two", 0, header=False)


def test_value_model_finds_the_curve_and_skips_bad_records(spark):
    def player(k, overall, age, value):
        fields = [""] * 12
        fields[1], fields[3], fields[7], fields[11] = str(k), str(age), str(overall), value
        return ",".join(fields)

    people = [(k, 50 + k * 7 % 40, 18 + k * 3 % 17) for k in range(60)]
    # values made up for the test, which follow a curve
    body = [player(k, r, a, f"€{np.exp(4 + 8 * (r / 100) ** 2 - a / 100):.6f}K") for k, r, a in people]
    body += [player(99, 70, 20, "€0"), player(98, 70, "?", "€1M"), player(97, 70, 20, "$1M"), "short"]
    got = player_model.predict_values(player_model.valued_players(lines_df(spark, [(1, "header"), *((i + 2, x) for i, x in enumerate(body))])))
    found = got.collect()
    assert len(found) == 60 and max(abs(np.log(r["predicted_k"] / r["value_k"])) for r in found) < 0.01
