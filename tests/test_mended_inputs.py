"""Inputs that are legal but rare.  All lines here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from tallyframe.functions import fields
from tallyframe.functions.percent import percent_text
from tallyframe.operators import aggregate
from tallyframe.plans import prices
from tallyframe.sources import lines as text_lines


@pytest.mark.parametrize("line, want", [
    ('a\x00b,"c, d",e', ["a\x00b", "c, d", "e"]),
    ('a,"x\x00c, y"', ["a", "x\x00c, y"]),
    ('1,5" pipe road,"Toronto, ON",z', ["1", '5" pipe road', "Toronto, ON", "z"]),
    ('"a ""b"", c",6" x 7",', ['a "b", c', '6" x 7"', ""]),
])
def test_quotes_and_nul_in_fields(spark, line, want):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(fields.csv_fields("line").alias("f"), fields.csv_well_formed("line").alias("ok")).first()
    assert row["f"] == want and row["ok"]


def test_every_price_line_is_typed_or_set_aside(spark):
    good = "11/26/2018,1,9.5,1,1,0.1,5"
    rows = [(1, "header"), (2, good), (3, good + "\r"), (4, "11/26/2018,1,9.5,1,1,0.1,12345678901234567890"),
            (5, "11/26/2018,1,9.5\r,1,1,0.1,5"), (6, "short")]
    lines = lines_df(spark, rows, "prices/T.csv")
    typed = {r.line_id for r in prices.typed_prices(lines, on_error="drop").collect()}
    problems = {r.line_no: r.reason for r in prices.price_problems(lines).collect()}
    assert typed == {2}
    assert problems == {3: "bad_number", 4: "bad_number", 5: "bad_number", 6: "short"}
    assert prices.daily_highs(lines).count() == 3


def test_null_groups_have_shares(spark):
    df = spark.createDataFrame([(None, 1), (None, 3), ("a", 5)], "g string, n int")
    got = sorted((r.g or "", r.n, r.pct) for r in aggregate.share_of_total(df, "n", within="g").collect())
    assert got == [("", 1, 25.0), ("", 3, 75.0), ("a", 5, 100.0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_percent_text_with_and_without_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(0.0001,), (50.0,), (66.66666666666667,), (None,)], "p double")
        assert [r[0] for r in df.select(percent_text("p")).collect()] == ["0.0001 %", "50 %", "66.666 %", None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_lines_are_numbered_across_file_blocks(spark, tmp_path):
    (tmp_path / "big.txt").write_text("".join(f"line {i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = text_lines.read_numbered_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 1
        assert df.where(F.col("line") != F.concat(F.lit("line "), F.col("line_no"))).count() == 0 and df.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
