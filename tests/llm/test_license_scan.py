"""License places against regular expressions and hand-written cases."""

import random
import re

import pytest

from lakeload.llm.license_scan import PHRASES, Template, TokenAutomaton, document_licenses, known_templates, scan

WORD = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def labels(text, templates=None):
    templates = templates or known_templates()
    return sorted({templates[k].label for k, *_ in scan(text, TokenAutomaton(templates))[1] if not templates[k].phrase})


@pytest.mark.parametrize(("text", "wanted"), [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("Licensed under the Apache License, Version 3.0.", []),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("licensed under CC BY-NC 4.0", ["cc-by-nc-4.0"]),
    ("licensed under a CC BY 4.0", ["cc-by-4.0"]),
    ("licensed under CC BY-ND 4.0", []),
    ("Released under the MIT License.", ["mit"]),
    ("It is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["gpl-3.0-or-later"]),
])
def test_notices(text, wanted):
    assert labels(text) == wanted


def test_regions_against_regular_expressions():
    r = random.Random(2)
    templates = [Template("one", "a [b [c]] {1-3} d"), Template("two", "a {b|c d|} a"), Template("three", "b {0-2} c {0-1} [a] d")]
    patterns = [r"a( b( c)?)?( \w){1,3} d", r"a( b| c d|) a", r"b( \w){0,2} c( \w)?( a)? d"]
    automaton = TokenAutomaton(templates)
    for _ in range(400):
        words = r.choices("abcde", k=r.randrange(14))
        n, found = scan(" .".join(words), automaton)
        wanted = []
        for at in range(len(words)):
            for k, pattern in enumerate(patterns):
                ends = [end for end in range(at + 1, len(words) + 1) if re.fullmatch(pattern, " ".join(words[at:end]))]
                wanted += [(k, at, max(ends))] if ends else []
        assert n == len(words) and found == wanted


@pytest.mark.parametrize("text", ["a [b", "a b]", "{0-3} a", "[a]", "a {b|c", ""])
def test_wrong_markup_is_refused(text):
    with pytest.raises(ValueError):
        TokenAutomaton([Template("x", text)])


def test_documents_against_regular_expressions(spark, tmp_path):
    r = random.Random(4)
    parts = ["MIT", "License", "license", "apache", "general", "public", "é", "mité", "x1", "released under the"]
    texts = ["".join(r.choice(parts) + r.choice([" ", "-", ".\n", "_", "\x7f"]) for _ in range(r.randrange(40))) for _ in range(200)]
    texts += [None, "", " .", "mit license " * 3000, "filler words " * 200_000 + "apache license", texts[0]]
    rows = [(k if k % 50 else None, t, 1, 2) for k, t in enumerate(texts, 1)]
    spark.createDataFrame(rows, "doc_id int, text string, n_words int, places int").write.parquet(str(tmp_path / "documents.parquet"))
    wanted = []
    for key, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items() if words[k:k + len(phrase.split())] == phrase.split()]
        wanted.append((key, len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))))
    got = document_licenses(spark, str(tmp_path)).collect()
    assert sorted(map(str, (tuple(x)[:6] for x in got))) == sorted(map(str, wanted))
    assert all(0 <= x.score <= 1 and set(x.base_labels.split(",")) <= {*x.labels.split(","), ""} for x in got)
    assert {x.n_words: x.score for x in got}[6000] == 1


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_licenses(spark, str(tmp_path)).count() == 0
