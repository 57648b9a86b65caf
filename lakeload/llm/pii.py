"""Personal data in texts, found by weakly supervised labelers.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers; these base
spans always count. Wider patterns propose further spans (spelled-out addresses, phone numbers
without a country code). Labelers that look at a proposal's form, its words and what stands
around it vote or abstain. Expectation-maximisation estimates how reliable each labeler
is without any hand-made labels, and its posteriors train a naive Bayes classifier over the
span's features, which decides on the proposals. All of it is Spark expressions; the driver
sees counts by pattern of votes only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.storage import Workspace

KINDS = ("email", "ip", "card", "phone")

# A run of repeated characters is only tried from its start (or from where the last match
# ended), and never given back: long texts then take linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",  # shorter numbers would fail anyway
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that a text with a match always passes.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Wider patterns, whose matches are proposals only.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(] ?(?:at|AT) ?[\])] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[(] ?(?:dot|DOT) ?[\])]) ?[A-Za-z0-9-]{1,63}+){1,5}+",
    "phone": r"(?<![0-9+().-])(?<![0-9+(). -] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])(?![ .-][0-9])",
}
#: Words that announce contact data, and ones that announce other numbers.
CONTACT_WORDS = ("call", "phone", "tel", "telephone", "mobile", "fax", "contact", "mail", "email", "e-mail", "write", "reach", "text", "whatsapp")
OTHER_WORDS = ("order", "invoice", "isbn", "version", "part", "serial", "ticket", "case", "item", "page", "no", "id", "ref", "figure")
TOP_LEVEL = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled
    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(digits(match), lambda d: F.length(d).between(16, 19) & passes_luhn(d))
    if kind == "phone":
        return F.length(digits(match)).between(8, 15)
    return F.lit(True)


def no_match() -> Column:
    return F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")


#: Numbers that are summed in one go. An array grows by copying, so long ones are summed in two levels.
RUN = 128


def sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it."""
    def add(done: Column, x: Column) -> Column:
        return F.struct((done["sum"] + x).alias("sum"), F.concat(done["all"], F.array(done["sum"])).alias("all"))

    def within(some: Column, first: Column) -> Column:
        return F.aggregate(some, F.struct(first.alias("sum"), F.array().cast("array<int>").alias("all")), add, lambda done: done["all"])

    runs = lambda n: F.transform(F.sequence(F.lit(0), F.floor((F.size(n) - 1) / RUN).cast("int")), lambda k: F.slice(n, k * RUN + 1, F.lit(RUN)))
    totals = lambda parts: F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x))
    long = lambda n: let(runs(n), lambda parts: let(within(totals(parts), F.lit(0)), lambda firsts: F.flatten(F.transform(parts, lambda part, k: within(part, F.get(firsts, k))))))
    return let(numbers, lambda n: F.when(F.size(n) <= RUN, within(n, F.lit(0))).otherwise(long(n)))


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and without overlap, as ``start, end, text, before``.

    Places are code points, the end exclusive. ``before`` is the text since the start of the match before.
    """
    def placed(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
            return let(sums_before(steps), lambda past: F.transform(found, lambda m, i: let(
                F.get(past, i) + F.length(F.get(gaps, i)),
                lambda start: F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("text"),
                                       F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.get(gaps, i)).alias("before")))))

        return let(F.split(text, pattern, -1), with_gaps)
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(no_match()))


def candidates(text: Column) -> Column:
    """Everything that a pattern finds: place, whether it is a base span, and the labelers' votes.

    Votes are 1 (personal), 0 (not) and null (no opinion); ``size`` is the length in steps of 4.
    """
    def judged(kind: str, proposed: bool) -> Callable[[Column], Column]:
        def judge(m: Column) -> Column:
            found = m["text"]
            before = F.lower(F.right(m["before"], F.lit(24)))
            right = valid(kind, found)
            form = {"email": ~found.rlike(r"\.\.|^[._-]"), "ip": right, "card": right,
                    "phone": let(digits(found), lambda d: F.length(F.array_join(F.array_distinct(F.split(d, "")), "")) > 3)}[kind]
            listed = {"email": F.lower(found).rlike(rf"[. ](?:{'|'.join(TOP_LEVEL)})$"), "ip": ~found.rlike(r"^(?:0|10|127|192\.168|255)\."),
                      "card": found.rlike("^[3-6]"), "phone": found.rlike(r"^(?:\+[1-9]|\(?[2-9])")}[kind]
            around = (F.when(before.rlike(rf"\b(?:{'|'.join(CONTACT_WORDS)})\W*$"), 1)
                      .when(before.rlike(rf"\b(?:{'|'.join(OTHER_WORDS)})\W*$"), 0))
            return F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                            (F.lit(False) if proposed else right).alias("base"), F.lit(proposed).alias("proposed"),
                            form.cast("int").alias("form"), listed.cast("int").alias("listed"), around.alias("around"),
                            F.floor((m["end"] - m["start"]) / 4).cast("int").alias("size"))
        return judge

    found = [F.transform(F.when(text.contains(HINTS[k]), matches(text, PATTERNS[k])).otherwise(no_match()), judged(k, False)) for k in KINDS]
    wider = [F.transform(matches(text, p), judged(k, True)) for k, p in PROPOSALS.items()]
    return F.concat(*found, *wider)


VOTES = ("form", "listed", "around")


def labeler_posteriors(counts: dict[tuple, int], rounds: int = 100) -> dict[tuple, float]:
    """The probability that a span is personal, by pattern of votes, from how often each occurs.

    Expectation-maximisation over a hidden class: each labeler has a rate of yes votes for
    personal spans and one for others, and abstains independently of the class.
    """
    labelers = range(len(VOTES))
    share, yes, wrong = 0.5, [0.8] * len(VOTES), [0.2] * len(VOTES)
    posterior: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = math.log(share / (1 - share))
            for j in labelers:
                if votes[j] is not None:
                    odds += math.log(yes[j] / wrong[j]) if votes[j] else math.log((1 - yes[j]) / (1 - wrong[j]))
            posterior[votes] = 1 / (1 + math.exp(-odds))

        def rate(j: int, of: Callable[[tuple], float]) -> float:
            voted = {v: n * of(v) for v, n in counts.items() if v[j] is not None}
            return (sum(n for v, n in voted.items() if v[j]) + 1) / (sum(voted.values()) + 2)

        personal = sum(n * posterior[v] for v, n in counts.items())
        share = (personal + 1) / (sum(counts.values()) + 2)
        yes = [rate(j, posterior.__getitem__) for j in labelers]
        wrong = [rate(j, lambda v: 1 - posterior[v]) for j in labelers]
    return posterior


def features(span: Column) -> Column:
    """What the classifier sees of a span, as strings like ``form=1``."""
    kind = span["kind"].cast("string")
    return F.array(F.concat(F.lit("kind="), kind), *(F.concat(F.lit(f"{v}="), F.coalesce(span[v].cast("string"), F.lit("none"))) for v in VOTES),
                   F.concat(F.lit("size="), kind, F.lit("/"), F.least(span["size"], F.lit(12)).cast("string")))


def train_classifier(found: DataFrame) -> Callable[[Column], Column]:
    """A test for spans, from a table with the arrays of ``candidates`` in its column ``spans``.

    Without candidates of both classes the test accepts nothing.
    """
    spans = found.select(F.explode("spans").alias("span"))
    counts = {tuple(r[v] for v in VOTES): r["n"] for r in spans.groupBy(*(F.col(f"span.{v}").alias(v) for v in VOTES)).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return lambda span: F.lit(False)
    posterior = labeler_posteriors(counts)
    pattern = lambda votes: ",".join("none" if v is None else str(v) for v in votes)
    known = F.create_map(*(F.lit(x) for votes, p in posterior.items() for x in (pattern(votes), p)))
    votes = F.concat_ws(",", *(F.coalesce(F.col(f"span.{v}").cast("string"), F.lit("none")) for v in VOTES))
    weighed = (spans.select(F.get(F.array(known), F.lit(0))[votes].alias("p"), F.explode(features(F.col("span"))).alias("feature"))
               .groupBy("feature").agg(F.sum("p").alias("personal"), F.sum(1 - F.col("p")).alias("other")).collect())
    personal, other = (sum(r[c] for r in weighed if r["feature"].startswith("kind=")) for c in ("personal", "other"))
    if min(personal, other) < 1:
        return lambda span: F.lit(False)
    weight = F.create_map(*(F.lit(x) for r in weighed for x in (r["feature"], math.log((r["personal"] + 1) / (personal + 2) * (other + 2) / (r["other"] + 1)))))
    odds = lambda span: F.aggregate(features(span), F.lit(math.log(personal / other)), lambda total, f: total + F.coalesce(weight[f], F.lit(0.0)))
    return lambda span: odds(span) > math.log(9)  # at least 90 % sure


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, base, spans`` for every row of ``docs``: arrays of ``kind, start, end`` in order.

    ``kind`` is a position in ``KINDS``; places are code points, the end exclusive. ``base`` has
    what the patterns find and checks confirm; ``spans`` adds the proposals that the trained
    classifier accepts and that touch no base span. Null and empty texts have no spans; null
    and repeated keys keep their rows. Other columns are ignored.
    """
    found = Workspace(docs.sparkSession).save(
        docs.select(F.col(key).alias("key"), let(F.coalesce(F.col(text), F.lit("")), candidates).alias("spans")), "spans")
    return _decided(found, "key", train_classifier(found)).withColumnRenamed("key", key)


def _decided(found: DataFrame, kept: str, accepts: Callable[[Column], Column]) -> DataFrame:
    """``kept, base, spans`` from the candidates in ``spans``."""
    def place(s: Column) -> Column:
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    base = F.filter("spans", lambda s: s["base"])
    added = F.filter("spans", lambda s: s["proposed"] & accepts(s) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("base", base).select(
        kept, F.sort_array(F.transform("base", place)).alias("base"), F.sort_array(F.transform(F.concat("base", added), place)).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``."""
    tags = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], F.array(before, F.get(tags, s["kind"]))).alias("out")))

    replaced = F.aggregate(by_place, start, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    All rows and all other columns stay as they are; null texts stay null.
    """
    scanned = docs.select(F.struct("*").alias("row"), let(F.coalesce(F.col(text), F.lit("")), candidates).alias("spans"))
    found = Workspace(docs.sparkSession).save(scanned, "scanned")
    return (_decided(found, "row", train_classifier(found.select("spans")))
            .select(*(masked(F.col("row")[c], F.col("spans")).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns)))


def listed_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: base counts and their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed_spans(F.col("base")), 256).alias("base_sha256"), listed_spans(F.col("spans")).alias("spans"))
