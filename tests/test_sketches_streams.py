import os


from tallyframe.operators import sketches


def test_count_min_never_undercounts(spark):
    rows = [("hot",)] * 500 + [(f"w{i % 50}",) for i in range(500)]
    df = spark.createDataFrame(rows, "w string")
    est = {r.w: r.est_n for r in sketches.estimate_frequencies(df, "w", epsilon=0.01, delta=0.01).collect()}
    exact = {r.w: r["count"] for r in df.groupBy("w").count().collect()}
    assert set(est) == set(exact)
    assert all(exact[k] <= est[k] <= exact[k] + 0.01 * len(rows) for k in exact)
    heavy = {r.w for r in sketches.heavy_hitters(df, "w", support=0.05, tolerance=0.02).collect()}
    assert heavy == {"hot"}


def test_quantiles_are_actual_values(spark):
    df = spark.createDataFrame([("a", float(x)) for x in range(1, 101)], "k string, v double")
    r = sketches.approx_quantiles(df, "k", "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], count_name="n").first()
    assert (r.n, r.q25, r.q50, r.q75) == (100, 25.0, 50.0, 75.0)
