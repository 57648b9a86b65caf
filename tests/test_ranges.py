import random

from lakeload.operators.ranges import latest_marker


def test_latest_marker_matches_brute_force(spark):
    rng = random.Random(7)
    rows, markers = [], []
    for g in range(4):
        n = rng.choice([5, 40, 300])
        for pos in range(1, n + 1):
            if rng.random() < 0.08:
                markers.append((f"g{g}", pos, pos * 10))
            else:
                rows.append((f"g{g}", pos))
                if rng.random() < 0.1:
                    rows.append((f"g{g}", pos))  # an exact repeat
    mdf = spark.createDataFrame(markers + markers[:3], "g string, pos long, val long")
    rdf = spark.createDataFrame(rows, "g string, pos long")
    out = latest_marker(rdf, mdf, ["g"], "pos", ["val"], prefix="m", bin_width=16)
    got = sorted((r.g, r.pos, r.m_pos, r.m_ord, r.m_next, r.val) for r in out.collect())
    want = []
    for g, pos in rows:
        ms = sorted({(p, v) for gg, p, v in markers if gg == g})
        before = [(p, v) for p, v in ms if p < pos]
        after = [p for p, _ in ms if p > pos]
        last = before[-1] if before else (None, None)
        want.append((g, pos, last[0], len(before), after[0] if after else None, last[1]))
    assert got == sorted(want)
