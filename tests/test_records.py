import pytest
from pyspark.sql import functions as F

from tallyframe.functions.fields import csv_field_count, csv_fields, csv_well_formed, legacy_fields
from tallyframe.plans import ontario, prices, toronto
from tallyframe.sources import records as rec

from conftest import lines_df


def fields_of(spark, line, expr):
    return spark.createDataFrame([(line,)], "line string").select(expr(F.col("line")).alias("f")).first().f


# Made-up record lines for the test, including deliberately broken quoting.
@pytest.mark.parametrize("line,plain,proper,legacy", [
    ("1,,c", ["1", "", "c"], ["1", "", "c"], ["1", "", "c"]),
    ('1,"a,b",c', ["1", '"a', 'b"', "c"], ["1", "a,b", "c"], ["1", "ab", "c"]),
    ('1,"a,b","c,d"', ["1", '"a', 'b"', '"c', 'd"'], ["1", "a,b", "c,d"], ["1", "ab", '"c', 'd"']),
    ('1,"a,b', ["1", '"a', "b"], ["1", "a,b"], None),
])
def test_field_splitting(spark, line, plain, proper, legacy):
    assert fields_of(spark, line, lambda c: F.split(c, ",", -1)) == plain
    assert fields_of(spark, line, csv_fields) == proper
    assert fields_of(spark, line, legacy_fields) == legacy


def test_well_formed_and_counts(spark):
    assert fields_of(spark, '1,"a,b",c', csv_well_formed) is True
    assert fields_of(spark, '1,"a,b', csv_well_formed) is False
    assert fields_of(spark, "", csv_field_count) == 1
    assert fields_of(spark, 'x,"say ""hi""",y', csv_fields) == ["x", 'say "hi"', "y"]


def test_header_skipped_and_short_rows(spark):
    df = lines_df(spark, [(1, "h0,h1,h2"), (2, "a,b,c"), (3, "a,b")])
    kept = rec.plain_records(df, {"x": 2}, on_error="drop").collect()
    assert [r.x for r in kept] == ["c"]
    with pytest.raises(Exception):
        rec.plain_records(df, {"x": 2}, on_error="fail").collect()


def test_toronto_quarantine_counts_fields(spark):
    df = lines_df(spark, [(1, "header"), (2, ",".join(["x"] * 17)), (3, "a,b"), (4, "")])
    got = {(r.line_no, r.n_fields, r.reason) for r in toronto.short_lines(df).collect()}
    assert got == {(3, 2, "short"), (4, 1, "short")}


def test_ontario_line_problems(spark):
    good = ",".join(["f"] * 11 + ['"unit, x"'] + ["f"] * 6)
    df = lines_df(spark, [(1, "h"), (2, good), (3, "a,b"), (4, good + ",extra"), (5, 'a,"open,b')])
    got = {r.line_no: (r.n_fields, r.reason) for r in ontario.line_problems(df).collect()}
    assert got == {3: (2, "short"), 4: (19, "long"), 5: (2, "bad_quote")}


def test_parse_disagreements(spark):
    fields = ["f"] * 11 + ['"unit, x"'] + ['"addr, 1"'] + ["f"] * 5
    df = lines_df(spark, [(1, "h"), (2, ",".join(fields)), (3, ",".join(["f"] * 18)), (4, 'a,"b')])
    got = {r.line_id: (r.proper_fields, r.legacy_fields, r.first_diff)
           for r in ontario.parse_disagreements(df).collect()}
    assert got == {2: (18, 19, 11), 4: (2, None, None)}


def test_prices_numeric_groups_and_order(spark):
    rows = [(1, "time,open,high,low,last,change,volume"), (2, "01/05/2021,1,9.5,1,1,+0.1,5"),
            (3, "12/30/2020,1,9.50,1,1,-0.1,5"), (4, "01/06/2021,1,10,1,1,+0,5"),
            (5, "01/07/2021,1,100.25,1,1,+0,5"), (6, "01/08/2021,1,N/A,1,1,+0,5"),
            (7, "02/30/2021,1,3,1,1,+0,5")]
    df = lines_df(spark, rows, "prices/T.csv")
    got = [(r.high, [str(d) for d in r.dates]) for r in prices.group_dates_by_high(prices.daily_highs(df)).collect()]
    assert got == [(9.5, ["2020-12-30", "2021-01-05"]), (10.0, ["2021-01-06"]), (100.25, ["2021-01-07"])]
    buckets = [(r.n, r.members) for r in prices.bucket_highs(prices.daily_highs(df)).collect()]
    assert buckets == [(1, [10.0, 100.25]), (2, [9.5])]
    problems = {r.line_no: r.reason for r in prices.price_problems(df).collect()}
    assert problems == {6: "bad_number", 7: "bad_date"}
    joined = {r.high: r.joined for r in prices.join_dates_by_high(prices.daily_highs(df)).collect()}
    assert joined[9.5] == "12/30/202001/05/2021"


def test_typed_fields_policy(spark):
    df = spark.createDataFrame([(1, "12", "1.5"), (2, "x", "2"), (3, None, "3")], "line_id bigint, a string, b string")
    got = sorted(tuple(r) for r in rec.typed_fields(df, {"a": "bigint", "b": "double"}, "drop", keep=("line_id",)).collect())
    assert got == [(1, 12, 1.5), (3, None, 3.0)]
    with pytest.raises(Exception):
        rec.typed_fields(df, {"a": "bigint"}, "fail", keep=("line_id",)).collect()


def test_readers_fail_by_default(spark):
    quoted = lines_df(spark, [(1, "h"), (2, 'a,"b,c",d'), (3, 'a,"open')])
    assert [r.x for r in rec.quoted_records(quoted, {"x": 1}, on_error="drop").collect()] == ["b,c"]
    with pytest.raises(Exception, match="malformed record"):
        rec.quoted_records(quoted, {"x": 1}).collect()
    price = lines_df(spark, [(1, "time,open,high,low,last,change,volume"), (2, "01/05/2021,1,2,1,1,+0,5"),
                             (3, "01/06/2021,1,N/A,1,1,+0,5")], "prices/T.csv")
    assert prices.typed_prices(price, on_error="drop").count() == 1
    with pytest.raises(Exception, match="price line does not parse"):
        prices.typed_prices(price).collect()


def test_long_quoted_field_parses(spark):
    # made-up line with a very long quoted field holding commas and escaped quotes
    inner = ('x,""y"" ' * 25000)
    line = f'1,"{inner}",z'
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(csv_well_formed("line").alias("ok"), csv_fields("line").alias("f"),
                    csv_field_count("line").alias("n")).first()
    assert got.ok is True and got.n == 3
    assert got.f[1] == inner.replace('""', '"') and got.f[2] == "z"


def test_many_fields_and_escapes_do_not_exhaust_the_stack(spark):
    # made-up junk lines: thousands of fields, thousands of escaped quotes
    many = ",".join(["a"] * 20000)
    escaped = '1,"' + '""' * 20000 + '",z'
    df = spark.createDataFrame([(many,), (escaped,)], "line string")
    got = df.select(csv_well_formed("line").alias("ok"), csv_field_count("line").alias("n")).collect()
    assert [(r.ok, r.n) for r in got] == [(True, 20000), (True, 3)]
    value = df.select(csv_fields("line").alias("f")).collect()[1].f[1]
    assert value == '"' * 20000


def test_parser_round_trip_against_python_csv(spark):
    import csv
    import random
    rng = random.Random(7)
    alphabet = ['a', 'b', ' ', ',', '"', 'é', '\t']

    def field():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))

    def render(value):
        if '"' in value or "," in value or (value and rng.random() < 0.3):
            return '"' + value.replace('"', '""') + '"'
        return value

    cases = []
    for _ in range(600):
        fields = [field() for _ in range(rng.randint(1, 8))]
        cases.append((",".join(render(f) for f in fields), fields))
    df = spark.createDataFrame([(line,) for line, _ in cases], "line string")
    got = df.select("line", csv_well_formed("line").alias("ok"), csv_fields("line").alias("f")).collect()
    by_line = {r.line: (r.ok, r.f) for r in got}
    for line, fields in cases:
        if line:  # Python's reader gives no fields at all for an empty line
            assert next(csv.reader([line])) == fields      # the rendering is valid CSV
        assert by_line[line] == (True, fields), line
    # cutting a line inside a quoted field leaves an unterminated quote
    cut = [line[: line.rindex('"')] for line, _ in cases if line.endswith('"')]
    flags = spark.createDataFrame([(c,) for c in cut], "line string").select(csv_well_formed("line")).collect()
    assert cut and not any(r[0] for r in flags)


def test_legacy_repair_matches_a_python_rendering(spark):
    import random
    rng = random.Random(9)
    # made-up lines with zero, one, two or more quotes
    alphabet = ["a", ",", '"', " ", "b"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(500)]

    def legacy(line):
        if '"' not in line:
            return line.split(",")
        first = line.index('"')
        second = line.find('"', first + 1)
        if second < 0:
            return None
        return (line[:first] + line[first + 1:second].replace(",", "") + line[second + 1:]).split(",")

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(legacy_fields("line").alias("f")).collect()]
    assert got == [legacy(x) for x in lines]
