"""Ranked counts against rows worked out by hand: ties, blanks, short records and headers."""

import os

import pytest

from tallyframe import __main__ as cli
from tallyframe.plans import jobs, ontario, players, toronto

from conftest import lines_df


def toronto_line(hood, fsa, gender, outcome):
    return f"1,Sporadic,20s,{hood},{fsa},Travel,CONFIRMED,2020-01-01,2020-01-02,{gender},{outcome},No,No,No,No,No,No"


def ontario_line(age, gender, city):
    return f'1,2021-01-01,2021-01-02,,,{age},{gender},CC,Resolved,,1,"Unit, {city}",1 Main Street,{city},K1A,w,45.0,-75.0'


def player_line(nationality):
    return ",".join(["0", "1", "Name", "20", "photo", nationality] + ["x"] * 83)


@pytest.fixture(scope="module")
def case_tables(spark, tmp_path_factory):
    """Made-up line tables for the test; line 1 of each is a header, and the last line is cut short."""
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "toronto_case_lines": [toronto_line("Rouge", "M1B", "MALE", "RESOLVED"), toronto_line("Rouge", "M1B", "MALE", "FATAL"),
                               toronto_line("Malvern", "M1B", "FEMALE", "RESOLVED"), toronto_line("", "", "FEMALE", "RESOLVED"), "1,2,3"],
        "ontario_case_lines": [ontario_line("20s", "MALE", "Ottawa"), ontario_line("20s", "FEMALE", "Ottawa"),
                               ontario_line("", "MALE ", "Barrie"), ontario_line("UNKNOWN", "MALE", "Guelph"), '1,2,"3'],
        "player_lines": [player_line("Arda"), player_line("Bree"), player_line("Arda"), player_line("Côte"), "1,2,3,4,5,Arda"],
    }
    for name, lines in tables.items():
        lines_df(spark, list(enumerate(["header," * 20, *lines], 1))).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(("query", "expected"), [
    (toronto.toronto_cases_by_area, {1: [" : ", "Malvern : M1B"], 2: ["Rouge : M1B"]}),
    (toronto.toronto_cases_by_area_outcome,
     {1: [" :  >> RESOLVED", "Malvern : M1B >> RESOLVED", "Rouge : M1B >> FATAL", "Rouge : M1B >> RESOLVED"]}),
    (toronto.toronto_cases_by_gender_outcome,
     {1: ["MALE with status => FATAL", "MALE with status => RESOLVED"], 2: ["FEMALE with status => RESOLVED"]}),
    (toronto.toronto_cases_by_gender, {2: ["FEMALE", "MALE"]}),
    (ontario.ontario_cases_by_gender, {1: ["FEMALE", "MALE "], 2: ["MALE"]}),
    (ontario.ontario_cases_by_city, {1: ["Barrie", "Guelph"], 2: ["Ottawa"]}),
    (ontario.ontario_cases_by_age_group, {1: ["", "UNKNOWN"], 2: ["20s"]}),
    (players.players_by_nationality, {1: ["Bree", "Côte"], 2: ["Arda"]}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_ranked_counts(spark, case_tables, query, expected):
    rows = query(spark, case_tables).collect()
    assert {r.n: list(r.members) for r in rows} == expected
    assert [r.n for r in rows] == sorted(expected)


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_any_field_of_files_without_a_header(spark, scratch):
    source = os.path.join(scratch, "in")
    write_file(source, "a.csv", ["a,x", "b,x", "c"])
    outputs = [os.path.join(scratch, name) for name in ("counts", "ranked", "counts2", "ranked2")]
    assert cli.main(["count-field", "--no-header", source, *outputs[:2], "1"]) == 0
    assert [r.value for r in spark.read.text(outputs[0]).collect()] == ["x\t2"]
    assert [(r.n, r.members) for r in jobs.quoted_field_job(spark, source, *outputs[2:], 0).collect()] == [(1, ["b", "c"])]


def test_each_price_line_is_counted_or_set_aside(spark, scratch):
    source = os.path.join(scratch, "in")
    # made-up prices: only the date and the high decide, so the bad volume of the first line does not matter
    write_file(source, "T.csv", ["01/05/2021,1,9.5,1,1,+0.1,none", "13/45/2021,1,9.5,1,1,+0.1,5", "01/06/2021,1,-,1,1,+0.1,5", "01/06/2021"])
    rows = jobs.dates_by_high(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "aside"), header=False).collect()
    assert [(r.symbol, r.high, len(r.dates)) for r in rows] == [("T", 9.5, 1)]
    aside = spark.read.parquet(os.path.join(scratch, "aside")).collect()
    assert {r.line_no: r.reason for r in aside} == {2: "bad_date", 3: "bad_number", 4: "short"}
