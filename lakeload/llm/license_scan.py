"""Licenses named or quoted in texts, by templates compiled to token automata.

A template is a license's wording with marked regions: ``[...]`` may be missing, ``{a|b}`` is one of
several wordings and ``{0-20}`` any words, as for a holder's name. All templates form one automaton
over words. It accepts a place only if every word outside those regions stands there exactly, so
near misses are no matches. Deterministic states are built when a text first needs them.

Texts are scanned where a template can begin, and only if they hold a word that some template
demands; most texts are just counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.encoding import balanced

#: Bytes of text that a task holds in one batch.
GROUP_BYTES = 4_000_000
#: Automaton states remembered before they are built anew.
MOST_STATES = 50_000
#: Everything in the ASCII range but lower-case letters and digits separates words.
TO_SPACE = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))
_MARKUP = re.compile(rb"\{(\d+)-(\d+)\}|[][{}|]|[^\x00-/:-`{-\x7f]+")

#: Phrases whose every place is reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Template:
    """A license's wording in template markup; ``phrase`` tells a plain name from a notice."""

    label: str
    text: str
    phrase: bool = False


def known_templates() -> list[Template]:
    """The library's templates and the plain phrases."""
    lines = resources.files(__package__).joinpath("license_templates.txt").read_text("utf-8").splitlines()
    sections = "\n".join(x for x in lines if not x.startswith("#")).split("== ")[1:]
    return [Template(label, text, True) for text, label in PHRASES.items()] + [Template(*s.split("\n", 1)) for s in sections]


class TokenAutomaton:
    """Finds the longest match of each template from a place on."""

    def __init__(self, templates: list[Template]):
        self._next: list[dict[bytes | None, set[int]]] = [{}]  # by state and word; None is any word
        self._skips: list[set[int]] = [set()]
        self._final: dict[int, int] = {}
        demanded = []
        for number, template in enumerate(templates):
            tokens = [(m[0], m[1] and (int(m[1]), int(m[2]))) for m in _MARKUP.finditer(template.text.encode().lower())]
            must: set[bytes] = set()
            state = self._state(0)
            end, rest = self._sequence(tokens, state, must)
            if rest or not must or None in {w for s in self._closure({state}) for w in self._next[s]} or end in self._closure({state}):
                raise ValueError(f"template {template.label!r} is not closed, begins with any word or demands no word")
            self._final[end] = number
            demanded.append(must)
        self._vocabulary = {w for words in self._next for w in words if w}
        self.demanded: list[bytes] = []
        while demanded:  # few words, of which every template demands one
            best = max(sorted(set().union(*demanded)), key=lambda w: (sum(w in d for d in demanded), len(w)))
            self.demanded.append(best)
            demanded = [d for d in demanded if best not in d]
        self._forget()
        firsts = sorted({w for s in self._closure({0}) for w in self._next[s] if w})
        self.starts = re.compile(rb"(?<![^ ])(?:" + b"|".join(map(re.escape, firsts)) + rb")(?![^ ])" if firsts else rb"(?!)")

    def _state(self, before: int) -> int:
        """A new state, reached from ``before`` without a word."""
        self._next.append({})
        self._skips.append(set())
        self._skips[before].add(len(self._next) - 1)
        return len(self._next) - 1

    def _step(self, state: int, word: bytes | None) -> int:
        self._next.append({})
        self._skips.append(set())
        self._next[state].setdefault(word, set()).add(len(self._next) - 1)
        return len(self._next) - 1

    def _sequence(self, tokens: list, state: int, must: set[bytes] | None) -> tuple[int, list]:
        """The state after the tokens up to a closing mark, and the tokens from there on."""
        while tokens and tokens[0][0] not in (b"]", b"}", b"|"):
            (token, span), tokens = tokens[0], tokens[1:]
            if span:
                skipped = []
                for k in range(span[1]):
                    skipped += [state] if k >= span[0] else []
                    state = self._step(state, None)
                for earlier in skipped:
                    self._skips[earlier].add(state)
            elif token == b"[":
                end, tokens = self._sequence(tokens, self._state(state), None)
                after = self._state(state)
                self._skips[end].add(after)
                state, tokens = after, self._closed(tokens, b"]")
            elif token == b"{":
                ends, more = [], True
                while more:
                    end, tokens = self._sequence(tokens, self._state(state), None)
                    ends.append(end)
                    if more := bool(tokens) and tokens[0][0] == b"|":
                        tokens = tokens[1:]
                tokens = self._closed(tokens, b"}")
                state = self._state(ends[0])
                for end in ends[1:]:
                    self._skips[end].add(state)
            else:
                state = self._step(state, token)
                if must is not None:
                    must.add(token)
        return state, tokens

    @staticmethod
    def _closed(tokens: list, mark: bytes) -> list:
        if not tokens or tokens[0][0] != mark:
            raise ValueError(f"a region of a template lacks its {mark.decode()}")
        return tokens[1:]

    def _closure(self, states: set[int]) -> frozenset[int]:
        found, front = set(states), list(states)
        while front:
            new = self._skips[front.pop()] - found
            found |= new
            front += new
        return frozenset(found)

    def _forget(self) -> None:
        self._sets: dict[frozenset[int], int] = {}
        self._members: list[frozenset[int]] = []
        self._moves: list[dict[bytes | None, int]] = []
        self._accepts: list[list[int]] = []
        self._number(frozenset())  # 0: no match any more
        self._number(self._closure({0}))

    def _number(self, members: frozenset[int]) -> int:
        if members not in self._sets:
            self._sets[members] = len(self._members)
            self._members.append(members)
            self._moves.append({})
            self._accepts.append([self._final[s] for s in members if s in self._final])
        return self._sets[members]

    def match(self, words: Iterator[bytes]) -> dict[int, int]:
        """Templates that match from the first word on, each with the most words that it takes."""
        if len(self._members) > MOST_STATES:
            self._forget()
        found: dict[int, int] = {}
        state = 1
        for taken, word in enumerate(words, 1):
            known = word if word in self._vocabulary else None
            after = self._moves[state].get(known)
            if after is None:
                reached = [self._next[s].get(w, ()) for s in self._members[state] for w in {known, None}]
                after = self._moves[state][known] = self._number(self._closure(set().union(*reached)))
            if not after:
                break
            state = after
            for template in self._accepts[state]:
                found[template] = taken
        return found


def count_words(data: bytes) -> int:
    """The words of a text whose other characters are spaces."""
    space = np.frombuffer(data, np.uint8) == 32
    return int(np.count_nonzero(space[:-1] & ~space[1:])) + (not space[0]) if len(data) else 0


_WORD = re.compile(rb"[^ ]+")


def scan(text: str, automaton: TokenAutomaton) -> tuple[int, list[tuple[int, int, int]]]:
    """A text's number of words, and all matches as template, first word and word after the last."""
    data = text.encode().lower().translate(TO_SPACE)
    found, words, counted = [], 0, 0
    if any(w in data for w in automaton.demanded):
        for start in automaton.starts.finditer(data):
            words += count_words(data[counted:start.start()])
            counted = start.start()
            matched = automaton.match(m[0] for m in _WORD.finditer(data, counted))
            found += [(template, words, words + taken) for template, taken in sorted(matched.items())]
    return words + count_words(data[counted:]), found


def find_licenses(docs: DataFrame, templates: list[Template] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, places`` for every row of ``docs``.

    ``places`` lists every match in order as ``label, phrase, first, after``: the template's label and kind,
    and its words' positions from 0, the end exclusive. From each start a template gives its longest match.

    A null text is an empty one, without words or places. Null and repeated keys keep their rows, an
    empty table gives none, and other columns are ignored.
    """
    templates = known_templates() if templates is None else templates
    TokenAutomaton(templates)  # wrong markup fails here, not in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(templates)
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()), ("after", pa.int64())]))
        for batch in balanced(batches, "text", GROUP_BYTES):
            counts, places = zip(*(scan(t, automaton) for t in batch.column("text").to_pylist()), strict=True)
            listed = [[{"label": templates[k].label, "phrase": templates[k].phrase, "first": a, "after": b} for k, a, b in found] for found in places]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.int64()), pa.array(listed, kind)], names=["key", "n_words", "places"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_words long, places array<struct<label:string,phrase:boolean,first:bigint,after:bigint>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def covered(places: Column) -> Column:
    """How many words lie in some of the places, which are in order of their first words."""
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(places, start, lambda done, p: F.struct(
        F.greatest(done["until"], p["after"]).alias("until"),
        (done["words"] + F.greatest(p["after"] - F.greatest(p["first"], done["until"]), F.lit(0))).alias("words")), lambda done: done["words"])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and notices, and the share of its words that they take."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    found = found.withColumn("base", F.filter("places", lambda p: p["phrase"]))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.first").alias("first_word"), F.array_max("base.first").alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"), (covered(F.col("places")) / F.greatest("n_words", F.lit(1))).alias("score"))
