"""Alerts, the nowcast, extract audits, word pairs and the long word ranking, on rows made up for the tests."""

import datetime
import os
import random
import statistics

import pytest

from conftest import lines_df
from tallyframe.__main__ import main
from tallyframe.plans import jobs, surveillance, toronto, word_pairs

DAY0 = datetime.date(2021, 1, 1)


def iso(n):
    return (DAY0 + datetime.timedelta(n)).isoformat()


def case(row_id, began="", reported="", city=""):
    return ",".join([str(row_id), began, reported] + [""] * 10 + [city])


def test_alerts_follow_a_plain_cumulative_sum(spark):
    pick = random.Random(1)
    counts = {"A": [pick.randint(0, 3) + (9 if 40 < d < 50 else 0) for d in range(70)], "": [0] * 69 + [1]}
    reported = [(city, d) for city, days in counts.items() for d, n in enumerate(days) for _ in range(n)]
    body = [case(k, "", iso(d), city) for k, (city, d) in enumerate(reported)] + [case(0, "", iso(reported[0][1]), "A"), case("x", "", "soon", "A")]
    got = {(r.city, (r.day - DAY0).days): tuple(r)[2:] for r in surveillance.outbreak_alerts(
        lines_df(spark, [(1, "header"), *[(k + 2, line) for k, line in enumerate(body)]])).collect()}
    first = min(d for _, d in reported)
    want = {}
    for city, days in counts.items():
        level = 0.0
        for d in range(first + 28, 70):
            before = days[d - 28:d]
            level = round(max(0.0, (0 if level > 5 else level) + (days[d] - statistics.mean(before)) / max(1.0, statistics.stdev(before)) - 0.5), 6)
            want[city, d] = (days[d], pytest.approx(level, abs=2e-6), level > 5)
    assert got == want and any(alert for _, _, alert in got.values())


def test_nowcast_follows_its_definition(spark):
    pick = random.Random(2)
    cases = [(b, b + pick.choice([0, 0, 1, 1, 2, 3, 7])) for b in range(20) if b != 15 for _ in range(pick.randint(1, 6))] + [(3, 1), (19, 30)]
    lines = lines_df(spark, [(1, "header"), *[(k + 2, case(k, iso(b), iso(r))) for k, (b, r) in enumerate(cases)]])
    now = 18
    known = [(b, r - b) for b, r in cases if b <= r <= now]

    def growth(k):
        low = sum(d <= k - 1 for b, d in known if now - b >= k)
        return sum(d <= k for b, d in known if now - b >= k) / low if low else 1

    want = {}
    for day in sorted({b for b, _ in known}):
        expected = n = sum(b == day for b, _ in known)
        for k in range(now - day + 1, max(d for _, d in known) + 1):
            expected *= growth(k)
        want[DAY0 + datetime.timedelta(day)] = (n, pytest.approx(expected), sum(b == day and r >= b for b, r in cases))
    got = {r.episode_day: tuple(r)[1:] for r in surveillance.nowcast(lines, iso(now)).collect()}
    assert got == want


def full(row_id, outcome=""):
    return ",".join([str(row_id)] + [""] * 7 + [outcome] + [""] * 9)


def test_audit_from_the_command_line(spark, scratch):
    extracts = {"a": ["header", full(1), full(1), full(2, "ill"), "short", full("x")], "b": ["header"],
                "c": ["changed header", full(1), full(2, "well"), full(2, "well"), full(3), '"open,' + full(4)]}
    os.makedirs(f"{scratch}/in")
    for name, lines in extracts.items():
        with open(f"{scratch}/in/{name}.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
    assert main(["extract-audit", f"{scratch}/in", f"{scratch}/out"]) == 0
    got = {r.file_name[-5:-4]: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"a": (5, 2, 1, 0, 2, False), "b": (0, 0, 0, 0, 0, False), "c": (5, 1, 2, 1, 1, True)}
    with pytest.raises(Exception, match="(?i)exists"):
        main(["extract-audit", f"{scratch}/in", f"{scratch}/out"])


def test_pairs_skip_punctuation_and_stay_in_their_line(spark):
    lines = spark.createDataFrame([("new york - city",), ("new york",), ("york",), (None,), ("--",), ("a a a",)], "line string")
    got = {(r.first, r.second): (r.n, round(r.lift, 6)) for r in word_pairs.pair_lift(lines, least=1).collect()}
    assert got == {("new", "york"): (2, 3.0), ("york", "city"): (1, 3.0), ("a", "a"): (2, 2.0)}


def test_severity_ignores_a_carriage_return(spark):
    fields = ["1", "", "20s"] + [""] * 7 + ["FATAL", "", "", "", "Yes", "No", "Yes\r"]
    (row,) = toronto.severity(lines_df(spark, [(1, "header"), (2, ",".join(fields)), (3, "2,,20s"), (4, ",".join(["3", *fields[1:10], "x"] + [""] * 6))])).collect()
    assert tuple(row) == ("20s", 2, 50.0, 0.0, 50.0, 50.0)


def test_long_word_ranking(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/t.txt", "w") as f:
        f.write("b a c a\nb, a!\n")
    assert main(["word-count", "--long", f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ranked"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/ranked").collect()] == ["1\tc", "2\tb", "3\ta"]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/counts").collect()) == ["a\t3", "b\t2", "c\t1"]
    assert jobs.word_count(spark, f"{scratch}/in", f"{scratch}/counts2", f"{scratch}/ranked2").count() == 3
