"""Quality rules for documents, learned as an ordered decision list.

Text statistics are Spark expressions. From labelled documents, sequential covering learns
conjunctions of thresholds that pick out bad documents: a rule grows by the condition that
gains most, is pruned on documents it was not grown on, and takes what it covers away before
the next rule starts. Losing a good document counts as much as missing many bad ones. The result is one readable conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.storage import Workspace

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"



def features(s: Column) -> dict[str, Column]:
    """What rules may test, by name, from the struct of ``text_statistics``."""
    def per(count: str, whole: str) -> Column:
        return s[count] / F.greatest(s[whole], F.lit(1))
    return {
        "words": s["n_words"].cast("double"), "characters_a_word": per("word_chars", "n_words"), "symbols_a_word": per("n_symbols", "n_words"),
        "calls_a_word": per("n_calls", "n_words"), "capitals_share": per("n_capitals", "word_chars"),
        "repeated_lines": per("n_dup_lines", "n_lines"), "repeated_words": per("n_repeat_words", "n_words"),
    }


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(ordered, lambda s: F.transform(s, lambda w, k: F.when(
            (F.get(s, k - 1)["h"] == w["h"]) | (F.get(s, k + 1)["h"] == w["h"]), w["i"])))
        return let(F.sort_array(F.filter(places, lambda p: p.isNotNull())), lambda p: F.aggregate(
            F.transform(p, lambda a, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - a, F.lit(3)))), F.lit(0), lambda x, y: x + y))

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
        return F.when(F.size(w) >= 3, found).otherwise(0)

    return let(words, count)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``statistics`` of whole-text counts.

    A null text counts as an empty one. The struct replaces a column of that name.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def without(t: Column, characters: str) -> Column:
        return F.length(F.translate(t, characters, ""))

    def counts(t: Column) -> Column:
        words = F.array_remove(F.split(t, "[ \t-\r]+"), "")
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike("[^ \t-\r]"))
        size = F.length(t)
        return let(lines, lambda found: F.struct(
            F.size(words).cast("long").alias("n_words"), without(t, SPACES).cast("long").alias("word_chars"),
            (size - without(t, SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"), F.size(found).cast("long").alias("n_lines"),
            (size - without(t, "!?")).cast("long").alias("n_calls"), (size - without(t, CAPITALS)).cast("long").alias("n_capitals")))

    return docs.withColumn("statistics", let(value, counts))


@dataclass(frozen=True)
class Condition:
    """``feature`` is at least (or else below) ``threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self, value: Callable[[str], Column]) -> Column:
        return value(self.feature) >= self.threshold if self.at_least else value(self.feature) < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def all_of(rule: Rule, value: Callable[[str], Column]) -> Column:
    return reduce(lambda a, b: a & b, (c.column(value) for c in rule), F.lit(True))


def keep_expression(rules: list[Rule], statistics: Column) -> Column:
    """The rules as one ordered conditional: false where a rule fits, else true."""
    value = features(statistics).__getitem__
    return reduce(lambda done, rule: F.when(all_of(rule, value), False).otherwise(done), reversed(rules), F.lit(True))


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, steps: int = 24, cost: int = 20) -> list[Rule]:
    """A decision list from a small table of ``good`` (boolean), ``grow`` (boolean) and features.

    A rule is worth the bad rows that it covers, less ``cost`` for each good one. Rules grow on
    the rows marked ``grow``; the others tell how many of a rule's conditions to keep, and the
    first rule that is worth nothing there ends the list. It may be empty.
    """
    names = [c for c in labelled.columns if c not in ("good", "grow")]
    tails = [x / steps / 8 for x in range(1, 8)]  # bad documents often are the few at an end
    shares = sorted([k / steps for k in range(1, steps)] + tails + [1 - x for x in tails])
    cuts = labelled.where("grow").agg(*(F.percentile_approx(n, shares, 10_000).alias(n) for n in names)).first()
    thresholds = {n: sorted(set(cuts[n] or [])) for n in names}
    worth = F.sum(F.when(F.col("good"), -cost).otherwise(1))

    def bin_of(name: str) -> Column:
        """How many of the feature's thresholds a row reaches."""
        return F.size(F.filter(F.lit(thresholds[name]), lambda t: t <= F.col(name)))

    reached = [F.struct(F.lit(n).alias("feature"), bin_of(n).alias("bin")) for n in names if thresholds[n]]
    if not reached:
        return []

    def best_condition(rows: DataFrame) -> tuple[int, Condition]:
        """The condition whose rows are worth most, from one count by feature and threshold."""
        bins: dict[str, dict[int, int]] = {}
        for r in rows.select("good", F.explode(F.array(*reached)).alias("at")).groupBy("at").agg(worth.alias("worth")).collect():
            bins.setdefault(r["at"]["feature"], {})[r["at"]["bin"]] = r["worth"]
        found = (0, Condition(names[0], True, 0.0))
        for name, worths in bins.items():
            for k, threshold in enumerate(thresholds[name], 1):
                above = sum(w for n, w in worths.items() if n >= k)
                for at_least, total in ((True, above), (False, sum(worths.values()) - above)):
                    if total > found[0]:
                        found = total, Condition(name, at_least, threshold)
        return found

    rules: list[Rule] = []
    left = labelled
    while len(rules) < most_rules:
        rule, value = (), 0
        growing = left.where("grow")
        while len(rule) < most_conditions:
            gained, condition = best_condition(growing)
            if gained <= value:
                break
            rule, value, growing = (*rule, condition), gained, growing.where(condition.column(F.col))
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        held_out = left.where("not grow").agg(*(F.sum(F.when(all_of(r, F.col), F.when(F.col("good"), -cost).otherwise(1))).alias(str(n))
                                                for n, r in enumerate(shorter))).first()
        value, n = max((held_out[n] or 0, -n) for n in range(len(shorter)))
        if value <= 0:
            break
        rules.append(shorter[-n])
        left = left.where(~all_of(rules[-1], F.col))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_labels: int = 20_000) -> list[Rule]:
    """Rules from labelled documents (``label`` 1 is good, 0 is bad), at most ``most_labels`` of them.

    The labels used are those with the smallest hashes of their keys. Null keys and labels are
    left out; without documents of both kinds there are no rules.
    """
    workspace = Workspace(docs.sparkSession)
    some = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("key"), (F.col(label) > 0).alias("good"))
            .orderBy(F.xxhash64("key"), "key").limit(most_labels))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(some), "key")  # at most most_labels rows
    measured = text_statistics(rows).select("good", (F.pmod(F.xxhash64(F.lit("grow"), "key"), F.lit(3)) > 0).alias("grow"),
                                            *(c.alias(n) for n, c in features(F.col("statistics")).items()))
    return learn_rules(workspace.save(measured.repartition(8), "labelled"))


def judge_quality(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with ``statistics``, ``base_failed`` and ``kept``, which replace columns of those names.

    Texts of under 50 words, and those with over half of their words in repeated three-word
    windows, fail whatever the rules say; null and empty texts are among them. Every row stays.
    """
    s = F.col("statistics")
    return (text_statistics(docs, text)
            .withColumn("base_failed", (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"]))
            .withColumn("kept", ~F.col("base_failed") & keep_expression(rules, s)))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged, by rules learned from ``labels``."""
    judged = judge_quality(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), fit_rules(docs, labels, key, text))
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether it is kept, by rules learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, rules).select(
        "doc_id", *(f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")
