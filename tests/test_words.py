from pyspark.sql import functions as F

from tallyframe.functions.text import token_array
from tallyframe.plans import words


def text(spark, lines):
    return spark.createDataFrame([(i + 1, "doc.txt", x) for i, x in enumerate(lines)],
                                 "line_id bigint, file_name string, line string")


# Made-up text for the test.
FIXTURE = ["to be, to be!", "", 'To -- don\'t\t"be"']


def test_word_counts_keep_case_and_empty_word(spark):
    got = {r.word: r.n for r in words.count_words(text(spark, FIXTURE)).collect()}
    assert got == {"to": 2, "be": 2, "To": 1, "dont": 1, '"be"': 1, "": 1}


def test_frequency_buckets(spark):
    got = [(r.n, r.members) for r in words.bucket_words_by_frequency(text(spark, FIXTURE)).collect()]
    assert got == [(1, ["", '"be"', "To", "dont"]), (2, ["be", "to"])]


def test_mean_length_by_initial_uses_raw_tokens(spark):
    got = {r.initial: r.avg_length for r in words.mean_length_by_initial(text(spark, FIXTURE)).collect()}
    assert got == {"t": 2.0, "b": 3.0, "T": 2.0, "-": 2.0, "d": 5.0, '"': 4.0}


def test_separators_null_and_code_points(spark):
    df = text(spark, ["a\u000bb c d\fe\r", None, "\U0001F600a"])
    toks = [r.t for r in df.select(F.explode(token_array("line")).alias("t")).collect()]
    assert toks == ["a\u000bb", "c d", "e", "\U0001F600a"]
    feats = {r.token: (r.initial, r.length) for r in words.token_features(df).collect()}
    assert feats["\U0001F600a"] == ("\U0001F600", 2)


def test_positions_are_one_based(spark):
    got = [(r.line_id, r.pos, r.token) for r in words.explode_tokens(text(spark, ["  x y ", "z"])).collect()]
    assert got == [(1, 1, "x"), (1, 2, "y"), (2, 1, "z")]


def test_top_words_rank_and_ties(spark):
    df = text(spark, ["b a c a b a"])
    got = [(r.rank, r.word, r.n) for r in words.rank_top_words(df, 2).collect()]
    assert got == [(1, "a", 3), (2, "b", 2)]


def test_counts_invariant_and_partitioning(spark):
    lines = ["w%d %s" % (i % 7, "x" * (i % 3)) for i in range(200)]
    df = text(spark, lines)
    one = sorted(words.count_words(df.coalesce(1)).collect())
    seven = sorted(words.count_words(df.repartition(7)).collect())
    assert one == seven
    buckets = words.bucket_words_by_frequency(df).collect()
    total = sum(r.n * len(r.members) for r in buckets)
    assert total == df.select(F.explode(token_array("line"))).count()


def test_hot_word_is_counted_exactly_with_partial_aggregation(spark):
    # made-up skewed text: one word holds a third of all tokens
    lines = ["hot " + " ".join(f"w{(i * 7 + j) % 97}" for j in range(2)) for i in range(3000)]
    df = text(spark, lines).repartition(8)
    counts = words.count_words(df)
    got = {r.word: r.n for r in counts.collect()}
    expected = {}
    for line in lines:
        for tok in line.split():
            expected[tok] = expected.get(tok, 0) + 1
    assert got == expected and got["hot"] == 3000
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    buckets = {r.n: r.members for r in words.bucket_words_by_frequency(df).collect()}
    assert buckets[3000] == ["hot"]


def test_tokens_and_words_match_a_python_rendering(spark):
    import random
    import re
    rng = random.Random(11)
    # made-up text built from separators, punctuation, accents, emoji and other whitespace
    alphabet = ["a", "B", "é", "\U0001F600", " ", "\t", "\r", "\f", "\u000b", " ", ",", ".", "!",
                "'", "-", '"', "(", "?", "*", "[", "]", ":", ";"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(400)] + [None]
    df = text(spark, lines)
    got = sorted((r.line_id, r.pos, r.token) for r in words.explode_tokens(df).collect())
    expected = sorted((i + 1, p + 1, tok) for i, line in enumerate(lines) if line is not None
                      for p, tok in enumerate(re.findall(r"[^ \t\n\r\f]+", line)))
    assert got == expected
    strip = str.maketrans("", "", "?*[],.!:-';")
    counts = {}
    for _, _, tok in expected:
        w = tok.translate(strip)
        counts[w] = counts.get(w, 0) + 1
    assert {r.word: r.n for r in words.count_words(df).collect()} == counts
