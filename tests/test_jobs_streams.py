import datetime as dt
import os

from tallyframe import __main__ as cli
from tallyframe.plans import ontario

from conftest import lines_df

# Made-up Ontario case lines for the test (18 fields; unit names quoted with a comma).
HEADER = "Row_ID,Accurate_Episode_Date,Case_Reported_Date,Test_Reported_Date,Specimen_Date,Age_Group," \
         "Client_Gender,Case_AcquisitionInfo,Outcome1,Outbreak_Related,Reporting_PHU_ID,Reporting_PHU," \
         "Reporting_PHU_Address,Reporting_PHU_City,Reporting_PHU_Postal_Code,Reporting_PHU_Website," \
         "Reporting_PHU_Latitude,Reporting_PHU_Longitude"


def case(row_id, reported, gender, outcome, city, age="30s", acq="CC"):
    return (f'{row_id},2021-01-01,{reported},,,{age},{gender},{acq},{outcome},,1,"Unit, {city}",'
            f'1 Main Street,{city},K1A 0A1,www.x.example,45.0,-75.0')


def test_cli_word_count(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("a b a\n")
    out = [os.path.join(scratch, x) for x in ("counts", "ranked")]
    assert cli.main(["word-count", src, *out]) == 0
    assert sorted(r.value for r in spark.read.text(out[0]).collect()) == ["a\t2", "b\t1"]
    assert cli.main(["no-such-job"]) == 2


def test_report_job_writes_sections(spark, scratch):
    rows = [(1, HEADER), (2, case(1, "2021-01-04", "MALE", "Resolved", "Ottawa")),
            (3, case(2, "2021-01-05", "FEMALE", "Resolved", "Ottawa")),
            (4, case(3, "2021-01-05", "FEMALE", "Fatal", "Barrie", age=""))]
    lines = lines_df(spark, rows, "ontario/cases.csv")
    out = os.path.join(scratch, "report")
    prof = {(r.dimension, r.category): r.n for r in ontario.write_report(spark, lines, out).collect()}
    assert prof[("gender", "FEMALE")] == 2 and prof[("age_group", "")] == 1
    text = [r.value for r in spark.read.text(os.path.join(out, "report")).collect()]
    assert text[0] == "Cases by gender" and text[1:3] == ["1\tMALE", "2\tFEMALE"]
    assert "Cases by acquisition" in text


def write_files(root, files):
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in lines))


def read_lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def toronto_line(outcome, gender="MALE"):
    f = ["1", "Sporadic", "20s", "Hood", "M1A", "Travel", "CONFIRMED", "2020-01-01", "2020-01-02", gender,
         outcome, "No", "No", "No", "No", "No", "No"]
    return ",".join(f)


def test_toronto_outcome_job_skips_headers_and_short_rows(spark, scratch):
    from tallyframe.plans import jobs
    src = os.path.join(scratch, "toronto")
    # made-up case files for the test
    write_files(src, {"a.csv": ["_id,header", toronto_line("RESOLVED"), toronto_line("FATAL"), "1,2,3"],
                      "b.csv": ["_id,header", toronto_line("RESOLVED")]})
    ranked = jobs.toronto_outcome(spark, src, os.path.join(scratch, "c"), os.path.join(scratch, "r"))
    assert [(r.n, r.members) for r in ranked.collect()] == [(1, ["FATAL"]), (2, ["RESOLVED"])]
    assert read_lines(spark, os.path.join(scratch, "c")) == ["FATAL\t1", "RESOLVED\t2"]
    assert read_lines(spark, os.path.join(scratch, "r")) == ["1\tFATAL", "2\tRESOLVED"]


def test_ontario_acquisition_job_reads_quoted_fields(spark, scratch):
    from tallyframe.plans import jobs
    src = os.path.join(scratch, "ontario")
    write_files(src, {"c.csv": [HEADER, case(1, "2021-01-04", "MALE", "Resolved", "Ottawa", acq="CC"),
                                case(2, "2021-01-04", "MALE", "Resolved", "Ottawa", acq="No known epi link"),
                                case(3, "2021-01-04", "MALE", "Resolved", "Ottawa", acq="CC"),
                                '4,2021-01-01,"open quote']})
    ranked = jobs.ontario_acquisition(spark, src, os.path.join(scratch, "c"), os.path.join(scratch, "r"))
    assert [(r.n, r.members) for r in ranked.collect()] == [(1, ["No known epi link"]), (2, ["CC"])]


def test_valuation_job_outputs(spark, scratch):
    from tallyframe.plans import jobs

    def player(nat, value):
        f = ["x"] * 89
        f[5], f[11] = nat, value
        return ",".join(f)
    src = os.path.join(scratch, "players")
    # made-up player rows for the test, one with a broken value
    write_files(src, {"p.csv": ["header", player("A", "€16.1M"), player("B", "€16M"), player("B", "€100K"),
                                player("C", "€xK")]})
    outs = [os.path.join(scratch, x) for x in ("sums", "ranked", "bad")]
    ranked = jobs.valuation(spark, src, *outs)
    assert [(r.total_k, r.members) for r in ranked.collect()] == [
        (16100.0, ["A -> Valuation at : € [units] -> K", "B -> Valuation at : € [units] -> K"])]
    assert [r.value for r in spark.read.parquet(outs[2]).collect()] == ["€xK"]


def test_dates_by_high_job_writes_a_folder_per_ticker(spark, scratch):
    from tallyframe.plans import jobs
    src = os.path.join(scratch, "prices")
    head = "time,open,high,low,last,change,volume"
    write_files(src, {"T.csv": [head, "01/05/2021,1,9.5,1,1,+0.1,5", "12/30/2020,1,9.50,1,1,-0.1,5",
                                "01/06/2021,1,10,1,1,+0,5", "01/08/2021,1,N/A,1,1,+0,5"],
                      "U.csv": [head, "01/05/2021,1,3,1,1,+0,5"]})
    out, bad = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    grouped = jobs.dates_by_high(spark, src, out, bad)
    assert [(r.symbol, r.high, len(r.dates)) for r in grouped.collect()] == [("T", 9.5, 2), ("T", 10.0, 1), ("U", 3.0, 1)]
    assert [r.value for r in spark.read.text(os.path.join(out, "symbol=T")).collect()] == [
        "9.5\t12/30/2020, 01/05/2021", "10.0\t01/06/2021"]
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["bad_number"]
