import os

import pytest

from tallyframe.operators.merge import upsert_latest
from tallyframe.plans import jobs
from tallyframe.sources.key_values import read_key_values, write_key_values
from tallyframe.sources.lines import read_numbered_lines


def test_key_value_round_trip_keeps_odd_keys(spark, scratch):
    df = spark.createDataFrame([("", 3), ('"Hi"', 1), ("  spaced  ", 2)], "k string, n bigint")
    path = os.path.join(scratch, "kv")
    write_key_values(df, path, "k", "n")
    back = sorted((r.key, r.value) for r in read_key_values(spark, path).collect())
    assert back == sorted([("", 3), ('"Hi"', 1), ("  spaced  ", 2)])
    with pytest.raises(Exception):
        write_key_values(df, path, "k", "n")


def test_key_with_tab_is_rejected(spark, scratch):
    df = spark.createDataFrame([("a\tb", 1)], "k string, n bigint")
    with pytest.raises(Exception):
        write_key_values(df, os.path.join(scratch, "bad"), "k", "n")


def test_numbered_lines(spark, scratch):
    os.makedirs(os.path.join(scratch, "in", "sub"))
    with open(os.path.join(scratch, "in", "sub", "a.txt"), "w", newline="") as fh:
        fh.write("one\r\ntwo\n\nfour\f\n")
    with open(os.path.join(scratch, "in", "b.txt"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1000)))
    got = {(r.file, r.line_no): r.line for r in read_numbered_lines(spark, os.path.join(scratch, "in")).collect()}
    assert got[("sub/a.txt", 1)] == "one" and got[("sub/a.txt", 3)] == "" and got[("sub/a.txt", 4)] == "four\f"
    assert all(got[("b.txt", i + 1)] == f"line {i}" for i in range(1000))
    assert len(got) == 1004


def test_word_count_job(spark, scratch):
    src = os.path.join(scratch, "text")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w") as fh:
        fh.write("to be, to be!\n\nTo -- don't\t\"be\"\n")
    ranked = jobs.word_count(spark, src, os.path.join(scratch, "counts"), os.path.join(scratch, "ranked"))
    assert [(r.n, r.members) for r in ranked.collect()] == [(1, ["", '"be"', "To", "dont"]), (2, ["be", "to"])]
    text = sorted(r.value for r in spark.read.text(os.path.join(scratch, "ranked")).collect())
    assert text == ['1\t, "be", To, dont', "2\tbe, to"]
    with pytest.raises(Exception):
        jobs.word_count(spark, src, os.path.join(scratch, "counts"), os.path.join(scratch, "ranked2"))


# Made-up case records for the test.
def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    schema = "row_id bigint, line_id bigint, received_at timestamp_ntz, outcome string, city string"
    import datetime as dt
    t = dt.datetime(2021, 1, 1)
    rows = [(1, 10, t, "Not Resolved", "X"), (1, 11, t + dt.timedelta(days=3), "Resolved", "X"),
            (2, 12, t, "Fatal", "Y"), (2, 13, t, "Fatal", "Y")]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "latest")
    kw = dict(key="row_id", line_id="line_id", order=("received_at", "line_id"), values=("outcome", "city"))
    first = sorted(tuple(r) for r in upsert_latest(spark, path, df, **kw).collect())
    again = sorted(tuple(r) for r in upsert_latest(spark, path, df, **kw).collect())
    assert first == again
    state = upsert_latest(spark, path, df, **kw).collect()
    got = {r.row_id: (r.line_id, r.outcome, r.copies) for r in state}
    assert got == {1: (11, "Resolved", 2), 2: (13, "Fatal", 2)}
    more = spark.createDataFrame([(1, 14, t + dt.timedelta(days=1), "Fatal", "X")], schema)
    third = {r.row_id: (r.line_id, r.copies) for r in upsert_latest(spark, path, more, **kw).collect()}
    assert third == {1: (11, 3), 2: (13, 2)}


def test_key_value_reader_policy(spark):
    from tallyframe.sources.key_values import parse_key_values
    df = spark.createDataFrame([("a\t1",), ("no tab",), ("b\tx",), ("\t3",)], "line string")
    assert sorted(tuple(r) for r in parse_key_values(df, on_error="drop").collect()) == [("", 3), ("a", 1)]
    with pytest.raises(Exception, match="without a tab or a number"):
        parse_key_values(df).collect()


def test_upsert_of_nothing_writes_nothing(spark, scratch):
    schema = "row_id bigint, line_id bigint, received_at timestamp_ntz, outcome string, city string"
    empty = spark.createDataFrame([], schema)
    path = os.path.join(scratch, "empty")
    kw = dict(key="row_id", line_id="line_id", order=("received_at", "line_id"), values=("outcome", "city"))
    assert upsert_latest(spark, path, empty, **kw).count() == 0
    assert not os.path.exists(path)


def test_key_value_random_round_trip(spark, scratch):
    import random
    rng = random.Random(3)
    # made-up keys: quotes, commas, edge spaces, accents, form feeds and the empty key
    alphabet = ['a', 'Z', ' ', '"', ',', 'é', '\f', '\u000b', '<>', '%']
    keys = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(300)}
    df = spark.createDataFrame([(k, i) for i, k in enumerate(sorted(keys))], "k string, n bigint")
    path = os.path.join(scratch, "random-kv")
    write_key_values(df, path, "k", "n")
    assert sorted((r.key, r.value) for r in read_key_values(spark, path).collect()) == sorted(
        (k, i) for i, k in enumerate(sorted(keys)))
    lines = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8", newline="") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    assert [ln.split("\t")[0] for ln in lines] == sorted(keys)   # key order across part files
