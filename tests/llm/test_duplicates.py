"""Near-duplicate documents and embeddings against comparing all pairs."""

import random

import numpy as np
import pytest

from lakeload.llm import minmax_dedup
from lakeload.llm.components import components
from lakeload.llm.lattice_dedup import cosines, near_vectors, nearest_e8, short_vectors
from lakeload.llm.minmax_dedup import keep_one_of_each, near_duplicates
from lakeload.llm.storage import Workspace


def groups(keys, links):
    """The least key that each key reaches."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    r = random.Random(1)
    mixed = [r.choice([(a, b), (b, a)]) for a, b in links * 2]
    got = {x["node"]: x["component"] for x in components(spark.createDataFrame([*mixed, (None, 1)], "a long, b long"), Workspace(spark)).collect()}
    wanted = groups({x for link in links for x in link}, links)
    assert got == {k: v for k, v in wanted.items() if k != v}


def made_up_texts():
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgh", k=4)) for _ in range(3000)]
    texts = []
    for _ in range(12):  # a family: copies with more and more words exchanged, so that similarities lie on both sides of the limit
        base = r.choices(words, k=r.randint(30, 200))
        for changes in (0, 0, 1, 1, 2, 3, 4, 6, 9, 14):
            copy = list(base)
            for _ in range(changes):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    return [*texts, texts[0].upper().replace(" ", " \n\t"), "two words", "TWO  words", "word", "", "   ", None, "é É", "é É", "é é"]


@pytest.mark.parametrize("block", [500, 7])
def test_documents_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minmax_dedup, "BLOCK_DOCUMENTS", block)
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    wanted = groups(range(len(texts)), links)
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)] + [(None, texts[0], 1, 2)], "doc_id long, text string, key int, node int")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == {None: wanted[0], **wanted}
    assert all(got[k]["n_shingles"] == len(s) and got[k]["kept"] == (wanted[k] == k) for k, s in enumerate(sets))
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == set(wanted.values())


@pytest.mark.parametrize("order", [1, -1])
def test_rows_that_repeat_a_key_link_by_their_texts(spark, order):
    r = random.Random(2)
    one, two = (" ".join(r.choices("abcdefghijklmnop", k=300)) for _ in range(2))
    near = lambda text: text + " end"
    rows = [(1, one, "x"), (1, two, "x"), (2, near(one), "x"), (3, near(two), "x"), (4, "", "x"), (4, "", "x"), (1, one, "y"), (None, near(two), "x"), (None, "only here", "x"), (None, "only here", "x")]
    docs = spark.createDataFrame(rows[::order], "doc_id int, text string, key string")
    found = near_duplicates(docs).collect()
    assert sorted((x.doc_id, x.component_id, x.kept) for x in found if x.doc_id) == [
        (1, 1, False), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (4, 4, True)]
    assert sorted((str(x.component_id), x.kept) for x in found if not x.doc_id) == [("1", False), ("None", False), ("None", True)]
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((str(x.doc_id), x.text) for x in left.collect()) == sorted([("1", one), ("1", two), ("4", ""), ("4", ""), ("None", "only here")])


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_lattice_point():
    r = np.random.default_rng(2)
    points = r.standard_normal((300, 8)) * 2
    near = nearest_e8(points)
    steps = np.concatenate([np.zeros((1, 8), np.int64), short_vectors()])
    assert len(steps) == 241 and ((steps[1:] ** 2).sum(axis=1) == 8).all()
    distances = ((2 * points[:, None] - near[:, None] - steps) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == 0).all()  # no neighbour is nearer
    assert (near.sum(axis=1) % 4 == 0).all() and (near % 2 == near[:, :1] % 2).all()


def test_cosines_of_many_pairs(monkeypatch):
    from lakeload.llm import lattice_dedup

    monkeypatch.setattr(lattice_dedup, "PAIR_NUMBERS", 50)
    r = np.random.default_rng(1)
    a, b = (np.array([r.standard_normal(n) * 10.0 ** r.integers(-200, 200) for n in r.choice([3, 8], 90)] + [np.ones(2)], dtype=object) for _ in range(2))
    wanted = [(x / abs(x).max()) @ (y / abs(y).max()) / np.linalg.norm(x / abs(x).max()) / np.linalg.norm(y / abs(y).max()) if len(x) == len(y) else -1 for x, y in zip(a, b)]
    assert np.allclose(cosines(a, b), wanted, atol=1e-14)


def test_embeddings_against_all_pairs(spark):
    r = np.random.default_rng(4)
    rows = []
    for _ in range(40):
        base = r.standard_normal(32)
        for noise in (0, 0, 0.05, 0.1, 0.15, 0.2):
            rows.append((base + noise * r.standard_normal(32)).tolist())
    labels = [k % 3 for k in range(len(rows))]
    for odd in (None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [2.0, 4.0]):
        rows.append(odd)
        labels.append(1)
    rows += [rows[0], rows[0]]
    labels += [None, labels[0]]
    units = [None if v is None or not v or None in v or not np.isfinite(v).all() or not np.any(v) else np.array(v) / np.linalg.norm(v) for v in rows]
    links = [(a, b) for a, x in enumerate(units) for b, y in enumerate(units[:a]) if x is not None and y is not None
             and len(x) == len(y) and labels[a] == labels[b] is not None and x @ y >= 0.98]
    wanted = groups(range(len(rows)), links)
    vectors = spark.createDataFrame([(k, v, x, 1) for k, (v, x) in enumerate(zip(rows, labels))], "vec_id long, embedding array<double>, label int, node int")
    got = {r["vec_id"]: r for r in near_vectors(vectors).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == wanted
    assert {k: r["n_links"] for k, r in got.items()} == {k: sum(k in link for link in links) for k in got}
    assert near_vectors(vectors.limit(0)).count() == 0
