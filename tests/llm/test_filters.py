"""Archives, URL rules, quality rules and personal data against plain Python."""

import base64
import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from lakeload.llm import pii
from lakeload.llm.quality_rules import fit_rules, judge_quality, keep_good, text_statistics
from lakeload.llm.storage import new_path
from lakeload.llm.url_filter import Rule, judge_urls
from lakeload.llm.warc import MAGIC, archive_pages, read_archives, write_archives


def test_archives_round_trip_at_any_split(spark):
    r = random.Random(9)
    pages = [None, "", "same", "same", "é" * 5000, *(r.randbytes(3000).decode("latin-1") for _ in range(60)), (MAGIC * 50).decode("latin-1")]
    data = spark.createDataFrame([(k, f"http://a.example/{k} ü\r\n", h, "x") for k, h in enumerate(pages)], "page_id long, url string, html string, sha1 string")
    folder = new_path(spark, "archives")
    listed = spark.createDataFrame(write_archives(archive_pages(data).coalesce(2), folder).collect(), "path string, size long")
    for split in (700, 5_000, 1 << 25):
        got = {x["record_id"]: x for x in read_archives(listed, folder, split_bytes=split).collect()}
        assert len(got) == len(pages) == read_archives(listed, folder, split_bytes=split).count()
        for k, html in enumerate(pages):
            payload, first = (html or "").encode(), min(n for n, p in enumerate(pages) if (p or "") == (html or ""))
            record = got[f"urn:page:{k}"]
            assert record["record_type"] == ("response" if first == k else "revisit")
            assert record["refers_to"] == (None if first == k else f"urn:page:{first}")
            assert record["payload_bytes"] == len(payload)
            assert record["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert record["payload"] == (payload if first == k else None)


def test_longest_url_rule_wins(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    wanted = {
        "http://A.Example.COM/en/x?y#z": ("a.example.com", "/en/x", "example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com/enough": ("example.com", "/enough", "com/", "allow"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "block"), "http://x.org?a=b/c": ("x.org", "", None, "block"), "mailto:x": ("", "", None, "block"), "": ("", "", None, "block"), None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(wanted)], "page_id long, url string, host string")
    got = {x["page_id"]: tuple(x)[1:] for x in judge_urls(pages, rules, otherwise="block").collect()}
    assert got == dict(enumerate(wanted.values()))
    assert judge_urls(pages, []).where("verdict = 'allow'").count() == len(wanted)


def test_statistics(spark):
    r = random.Random(2)
    texts = [None, "", " \n ", "a b", "a b c", "x y z x y z x y z", "# $\n\n# $\n é", *(" ".join(r.choices("ab\n#c", k=60)) for _ in range(50))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in text_statistics(docs).collect():
        text = row["text"] or ""
        words, lines = re.findall("[^ \t-\r]+", text), [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + n for k, w in enumerate(windows) if windows.count(w) > 1 for n in range(3)}
        assert tuple(row["statistics"])[:5] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_rules_find_bad_documents_that_they_have_not_seen(spark):
    r = random.Random(6)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(2000)]

    def text(kind):
        w = r.choices(words, k=r.randint(60, 200))
        return " ".join({"symbols": [x + "###" for x in w], "capitals": [x.upper() for x in w]}.get(kind, w))

    kinds = [r.choice(["plain"] * 6 + ["symbols", "capitals"]) for _ in range(900)]
    docs = spark.createDataFrame([(k, text(x), "x") for k, x in enumerate(kinds)], "doc_id long, text string, kept string").repartition(4)
    labels = spark.createDataFrame([(k, int(x == "plain")) for k, x in enumerate(kinds[:600])] + [(None, 1), (5, None)], "doc_id long, quality int")
    judged = judge_quality(docs, fit_rules(docs, labels)).where("doc_id >= 600").collect()
    assert sum(x["kept"] == (kinds[x["doc_id"]] == "plain") for x in judged) >= 0.97 * len(judged)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.where("kept = 'x'").count() == kept.count()
    assert fit_rules(docs, labels.limit(0)) == []


def test_personal_data(spark):
    """Addresses and numbers here are made up for the test."""
    card = "4111 1111 1111 1111"
    texts = [None, "", f"é😀 a.b@mail.example.com, {card}; +1 (555) 010-9999 and 10.0.0.1.", "a@b.c-d_e@f.g x@y", "1.2.3.4.5.6.7.8 999.1.1.1", "4111111111111112",
             "1" * 5000, "a" * 50_000 + "@", "+1 23", "+" * 100 + "49 30 123456", "a@b.c" * 50, "0" * 16]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def counts(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    for k, text in enumerate(texts):
        wanted = [(n, m.start(), m.end()) for n, kind in enumerate(pii.KINDS) for m in re.finditer(patterns[kind], text or "") if counts(kind, m[0])]
        assert [tuple(s) for s in found[k]["base"]] == wanted
        assert set(wanted) <= {tuple(s) for s in found[k]["spans"]}
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    clean = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert clean[2] == "é😀 a [EMAIL], [CARD]; [PHONE] and [IP].".replace("a [EMAIL]", "[EMAIL]") and clean[0] is None and clean[5] == texts[5]


def test_labelers_that_agree_are_trusted():
    counts = {(1, 1, None): 80, (0, 0, None): 60, (1, 0, 1): 10, (1, 0, 0): 5, (0, 1, 0): 10}
    posterior = pii.labeler_posteriors(counts)
    assert posterior[1, 1, None] > 0.9 and posterior[0, 0, None] < 0.1


def test_proposals_are_added_where_labelers_vouch_for_them(spark):
    """Numbers here are made up for the test."""
    r = random.Random(8)
    number = lambda: f"{r.randint(200, 999)}-{r.randint(200, 999)}-{r.randint(1000, 9999)}"
    rows = [f"please call {number()} today" for _ in range(60)] + [f"please call +1 {number()} now" for _ in range(60)] + [f"see part 111-111-{r.choice('01') * 4} there" for _ in range(80)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "doc_id long, text string")
    found = pii.find_personal_data(docs).select("doc_id", F.size("spans").alias("n")).collect()
    assert all(x["n"] == (x["doc_id"] < 120) for x in found)


def test_very_many_spans_in_one_text(spark):


    n = 16_000
    text = " ".join(f"é user{k}@mail.example," for k in range(n))
    started = time.time()
    (row,) = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert time.time() - started < 30  # it took over a minute when every match copied all those before it
    assert len(row.base) == n
    assert all(text[s.start:s.end] == f"user{k}@mail.example" for k, s in enumerate(row.base))
