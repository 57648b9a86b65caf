"""Empty tables, and URL rules against trying every rule."""

import random

import numpy as np
import pytest

from lakeload.llm import best_fit, minmax_dedup, packing, pii, quality_rules, sentencepiece_bpe, token_counts, url_filter, warc
from lakeload.llm.encoding import tokenizer_file

DOCS = "doc_id int, text string, lang string, source string, n_chars int"


def test_no_rows_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    tokens, pieces = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    kept = [quality_rules.keep_good(docs, labels), minmax_dedup.keep_one_of_each(docs), pii.mask_personal_data(docs)]
    assert all(rows.columns == docs.columns and rows.count() == 0 for rows in kept)
    for rows in (warc.pages_through_archives(spark, str(tmp_path)), pii.find_personal_data(docs), best_fit.pack_best_fit(docs, tokens), packing.pack(docs, tokens),
                 token_counts.count_tokens(docs, tokens), sentencepiece_bpe.encode_and_decode(docs, pieces), quality_rules.judge_quality(docs, []), url_filter.judge_urls(pages)):
        assert rows.count() == 0


def test_urls_against_every_rule(spark):
    r = random.Random(7)
    hosts, paths = ["a.b", "b", "x.a.b", "ab", "a", "é.b"], ["/", "/p", "/p/", "/p/q", "/é"]
    rules = [url_filter.Rule(v, h, p) for (h, p), v in {(r.choice(hosts), r.choice(paths)): r.choice(["allow", "block"]) for _ in range(14)}.items()]
    urls = [f"http://{r.choice(['', 'www.', 'x'])}{r.choice(hosts).upper()}{r.choice([*paths, ''])}{r.choice(['', 'q', '?/p', '#'])}" for _ in range(300)] + [None, "", "a.b/p", "://"]
    found = set()
    for got in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect():
        fit = [x for x in rules if got.host and (got.host == x.host or got.host.endswith("." + x.host)) and got.path.startswith(x.path)]
        best = max(fit, key=lambda x: len(x.host + x.path), default=None)
        assert (got.rule, got.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow")), urls[got.page_id]
        found.add(got.rule)
    assert len(found) > 8


@pytest.mark.parametrize("digest", [0, 2**64 - 1])
def test_rules_that_share_a_digest(tmp_path, monkeypatch, digest):
    monkeypatch.setattr(url_filter, "digests", lambda texts: np.full(len(texts), digest, np.uint64))
    rules = [url_filter.Rule("allow", "a", "/"), url_filter.Rule("block", "b", "/"), url_filter.Rule("block", "c", "/x")]
    url_filter.write_index(rules, str(tmp_path / "rules"))
    assert url_filter.RuleIndex(str(tmp_path / "rules")).lookup(["b/", "a/", "c/x", "d/"]) == ["block", "allow", "block", None]
