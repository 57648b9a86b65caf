"""Mined phrases against counting all phrases in plain Python."""

import random
import re
from collections import Counter

import pytest

from lakeload.llm import collocations as module
from lakeload.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def expected(rows, support, longest, most, absorbed):
    counts, totals = {}, Counter()
    for text, lang in rows:
        counter = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counter.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        kept = []
        for p, a in found.items():
            inside = any(len(q) > len(p) and 100 * b >= absorbed * a and any(q[k:k + len(p)] == p for k in range(len(q))) for q, b in found.items())
            if not inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, totals[lang], -score) for n, (score, a, p, left, right) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


def made_up_rows():
    r = random.Random(3)
    words = ["New", "york", "é", "É", "ß", "of", "the", "x y", "a", "b", "\x1f", "日本"]
    text = lambda size: "".join(r.choice(words) + r.choice([" ", "  ", "\t", " ", " ", ", ", ".", "\n", "\r\n", "! "]) for _ in range(size))
    rows = [(text(r.randrange(60)), r.choice(["en", "de", None, "und"])) for _ in range(120)]
    return [*rows, *rows[:5], ("new york city " * 30, "en"), ("only once here", "fr"), ("", "en"), (None, "en"), (" .,\t", None)]


@pytest.mark.parametrize(("support", "longest", "most", "slice_bytes"), [(10, 3, 2000, 2_000_000), (3, 4, 7, 20), (1, 2, 50, 3)])
def test_phrases_against_counting_all(spark, monkeypatch, support, longest, most, slice_bytes):
    monkeypatch.setattr(module, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(module, "BLOCK_BYTES", 2_000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, *row, "other", 1) for k, row in enumerate(rows)], SCHEMA).repartition(7)
    got = sorted(tuple(r) for r in collocations(docs, support, longest, most).collect())
    assert got == expected(rows, support, longest, most, 50)
    assert got


def test_counts_beyond_64_bits_stay_exact(spark):
    a, l, r = 3_000_000_000_000, 3_000_000_000_001, 3_000_000_000_007
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    from pyspark.sql import functions as F

    product = row.select((module.exact(F.col("a")) * module.exact(F.col("a"))).alias("x"), (module.exact(F.col("l")) * module.exact(F.col("r"))).alias("y")).first()
    assert (int(product.x), int(product.y)) == (a * a, l * r)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
