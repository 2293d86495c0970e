from decimal import Decimal
from tallyframe.functions.percent import percent_text
from tallyframe.operators import aggregate
from tallyframe.plans import players, reports
from tallyframe.sources.bucket_reports import parse_bucket_reports

from conftest import lines_df

# Made-up player values for the test, including deliberately broken amounts.
MONEY = [("A", "€16.1M", "ok", Decimal("16100.000")), ("B", "€16M", "ok", Decimal("16000.000")),
         ("B", "€100K", "ok", Decimal("100.000")), ("B", "£50K", "ok", Decimal("50.000")),
         ("C", "€0", "zero", Decimal("0.000")), ("C", "€5", "zero", Decimal("0.000")),
         ("D", "€500", "unknown_suffix", None), ("D", "€2m", "unknown_suffix", None),
         ("E", "€xK", "malformed", None), ("E", "€", "malformed", None)]


def player_lines(spark):
    def line(nat, value):
        f = ["x"] * 12
        f[5], f[11] = nat, value
        return ",".join(f)
    return lines_df(spark, [(1, "header")] + [(i + 2, line(n, v)) for i, (n, v, _, _) in enumerate(MONEY)],
                    "players/p.csv")


def test_valuation_exact_ties(spark):
    recs = players.player_records(player_lines(spark))
    got = {(r.nationality, r.currency): r.total_k for r in players.valuation(recs).collect()}
    assert got == {("A", "€"): 16100.0, ("B", "€"): 16100.0, ("B", "£"): 50.0}
    with_zero = {(r.nationality, r.currency) for r in players.valuation(recs, include_zero=True).collect()}
    assert ("C", "€") in with_zero
    ranked = players.valuation_buckets(recs).collect()
    assert [(r.total_k, len(r.members)) for r in ranked] == [(50.0, 1), (16100.0, 2)]
    bad = {r.value for r in players.value_quarantine(recs).collect()}
    assert bad == {"€500", "€2m", "€xK", "€"}


def test_percent_text(spark):
    df = spark.createDataFrame([(50.0,), (12.5,), (200 / 3,), (0.00012345,), (100.0,)], "p double")
    got = [r.t for r in df.select(percent_text("p").alias("t")).collect()]
    assert got == ["50 %", "12.5 %", "66.666 %", "0.0001 %", "100 %"]


def test_bucket_reports_and_shares(spark):
    df = spark.createDataFrame([(1, "City", "1\t, , <>2\t, , A, , B<>5\t, , C, D, E<>")],
                               "report_id bigint, section string, body string")
    got = sorted((r.n, r.member) for r in parse_bucket_reports(df).collect())
    assert got == [(1, ""), (2, "A"), (2, "B"), (5, "C"), (5, "D"), (5, "E")]
    dash = {r.category: r.pct for r in reports.report_dashboard(df).collect()}
    assert dash == {"": 5.0, "A": 10.0, "B": 10.0, "C": 25.0, "D": 25.0, "E": 25.0}


def test_share_of_total_sums_to_100(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 4)], "k string, n bigint")
    assert abs(sum(r.pct for r in aggregate.share_of_total(df, "n").collect()) - 100) < 1e-9


def test_share_of_zero_total_is_null(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "k string, v double")
    assert [r.pct for r in aggregate.share_of_total(df, "v").collect()] == [None, None]


def test_valuation_fails_on_malformed_values_when_asked(spark):
    import pytest
    recs = players.player_records(player_lines(spark))
    with pytest.raises(Exception, match="malformed money value"):
        players.valuation(recs, on_error="fail").collect()
    assert players.valuation(recs, on_error="drop").count() == 3


def test_bucket_report_parsing_matches_a_python_rendering(spark):
    import random
    rng = random.Random(13)
    # made-up report bodies: mixed separators, blank members, edge spaces and quotes
    names = ["A", "B c", " D ", '"E"', "F-G", ""]
    bodies = []
    for _ in range(120):
        recs = []
        for n in rng.sample(range(1, 50), rng.randint(1, 5)):
            members = rng.sample(names, rng.randint(1, 3))
            recs.append(f"{n}\t" + "".join(rng.choice([", , ", ", "]) + m for m in members))
        sep = rng.choice(["<>", "\n"])
        bodies.append(sep.join(recs) + rng.choice(["", sep]))

    def parse(body):
        out = []
        for rec in body.replace("<>", "\n").split("\n"):
            if not rec:
                continue
            n, rest = rec.split("\t", 1)
            members = [m for m in rest.split(", ") if m] or [""]
            out.extend((int(n), m) for m in members)
        return out

    df = spark.createDataFrame([(i, "City", b) for i, b in enumerate(bodies)], "report_id bigint, section string, body string")
    got = sorted((r.report_id, r.n, r.member) for r in parse_bucket_reports(df).collect())
    assert got == sorted((i, n, m) for i, b in enumerate(bodies) for n, m in parse(b))


def test_week_start_is_the_monday_on_or_before(spark):
    import datetime as dt
    from tallyframe.functions.dates import week_start
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_start("d").alias("w")).collect()]
    assert got == [d - dt.timedelta(days=d.weekday()) for d in days]
