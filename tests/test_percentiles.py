import math
import random

from spanscope.operators.percentiles import exact_percentiles


def nearest_rank(values, q):
    vals = sorted(values)
    k = max(1, math.ceil(round(q * len(vals), 9)))
    return vals[k - 1]


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    groups = {}
    for g in range(12):
        n = rnd.choice([1, 2, 3, 10, 57, 4000])
        for _ in range(n):
            v = rnd.choice([0, 1, 5, 5, -3, 2**40 + rnd.randrange(1000), rnd.randrange(-(2**62), 2**62), rnd.randrange(100)])
            rows.append((f"g{g}", v))
            groups.setdefault(f"g{g}", []).append(v)
    df = spark.createDataFrame(rows, "g string, v bigint")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", qs, "n", "most").collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert (got[g].n, got[g].most) == (len(vals), max(vals))
        for name, q in qs.items():
            assert got[g][name] == nearest_rank(vals, q), (g, name)


def test_exact_decimal_rank(spark):
    # 0.9 * 10 must be rank 9, not 10.
    df = spark.createDataFrame([("a", v) for v in range(1, 11)], "g string, v bigint")
    row = exact_percentiles(df, ["g"], "v", {"p90": 0.9}).collect()[0]
    assert row.p90 == 9
