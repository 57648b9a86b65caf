"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A batch's distinct words lie end to end in flat numpy arrays of symbols. In every round each
word finds its best-ranked neighbouring pair and merges it, leftmost first; the arrays are then
compacted, and words in which no pair is left drop out. The ids are those that the
sentencepiece library gives; the model file supplies pieces and scores only.

Words start at a space, as no piece of such a vocabulary has a space after another character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.encoding import balanced, tokenizer_file

SPACE = "▁"  # stands for a space in pieces
GROUP_BYTES = 2_000_000
#: Characters beyond which a word is merged pair by pair: rounds would take time in proportion to its length squared.
LONG_WORD = 2_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in a model file
NO_PAIR = np.iinfo(np.int64).max


class MergeModel:
    """Pieces of a BPE model with byte fallback, and the pairs that merge into them."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules, trainer = model.normalizer_spec, model.trainer_spec
        if (trainer.model_type != 2 or not trainer.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.escape_whitespaces or not rules.add_dummy_prefix or {p.type for p in model.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only BPE models with byte fallback, a leading space and unchanged characters are supported")
        self._pairs: dict[int, tuple[int, int]] = {}
        normal = {p.piece: k for k, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("a piece has a space after another character")
        self.bytes = np.zeros(256, np.int64)
        for k, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[3:-1], 16)] = k
        self.byte_of = {k: b for b, k in enumerate(self.bytes.tolist())}
        self.shown = [None if p.type == BYTE else p.piece.replace(SPACE, " ") for p in model.pieces]
        self.characters = {p: k for p, k in normal.items() if len(p) == 1}
        scores = {k: -model.pieces[k].score for k in normal.values()}
        order = {s: n for n, s in enumerate(sorted(set(scores.values())))}
        # Symbols are piece ids; a part that merges but is no piece itself has no id, so pairs are of pieces only.
        pairs = sorted((normal[p[:c]] << 32 | normal[p[c:]], order[scores[k]], k)
                       for p, k in normal.items() for c in range(1, len(p)) if p[:c] in normal and p[c:] in normal)
        self.pair, self.rank, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # A pair may merge everywhere at once if nothing that it can become part of would go before it.
        best_of: dict[str, int] = {}
        for p, k in normal.items():
            for c in range(1, len(p)):
                for part in (p[:c], p[c:]):
                    best_of[part] = min(best_of.get(part, len(order)), order[scores[k]])
        self.at_once = np.array([best_of.get(model.pieces[k].piece, len(order)) > r for r, k in zip(self.rank, self.merged, strict=True)])
        split_lines = "" if any("\n" in p for p in normal) else "\n"
        words = rf"{SPACE}*[^{SPACE}{split_lines}]+|{SPACE}+" + f"|{split_lines}" * bool(split_lines)
        self._words = re.compile(words)
        # Runs of spaces rank last and alike, so a long run fills whole pieces from its left: those are words, too.
        runs = [p for p in normal if not p.strip(SPACE) and len(p) > 1]
        if runs and {scores[normal[p]] for p in runs} == {max(scores.values())}:
            longest = max(runs, key=len)
            (ids,) = self.encode_words([longest * 2])
            if ids == [normal[longest]] * 2:
                self._words = re.compile(f"{longest}(?={SPACE})|{words}")

    def words(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it."""
        return self._words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Rounds over all words together suit short ones; a long one goes through its pairs in order."""
        long = [k for k, w in enumerate(words) if len(w) > LONG_WORD]
        if not long:
            return self._by_rounds(words)
        found = iter(self._by_rounds([w for w in words if len(w) <= LONG_WORD]))
        return [self._by_order(w) if len(w) > LONG_WORD else next(found) for w in words]

    def _by_order(self, word: str) -> list[int]:
        """Ids of one word, merging its best-ranked pair, of equal ones the first, until no pair is left."""
        symbols = [self.characters.get(c, -1 - ord(c)) for c in word]
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        known = self._pairs = self._pairs or dict(zip(self.pair.tolist(), zip(self.rank.tolist(), self.merged.tolist(), strict=True), strict=True))
        pair = lambda a, b: known.get(symbols[a] << 32 | symbols[b]) if symbols[a] >= 0 and symbols[b] >= 0 else None
        waiting = [(p[0], k, symbols[k], symbols[k + 1], p[1]) for k in range(len(symbols) - 1) if (p := pair(k, k + 1))]
        heapify(waiting)
        while waiting:
            _, a, left, right, merged = heappop(waiting)
            b = after[a]
            if symbols[a] != left or b < 0 or symbols[b] != right:
                continue  # one of the two has merged with another symbol since
            symbols[a], symbols[b] = merged, None
            after[a] = c = after[b]
            if c >= 0:
                before[c] = a
                if p := pair(a, c):
                    heappush(waiting, (p[0], a, merged, symbols[c], p[1]))
            if (z := before[a]) >= 0 and (p := pair(z, a)):
                heappush(waiting, (p[0], z, symbols[z], merged, p[1]))
        return [x for s in symbols if s is not None for x in ([s] if s >= 0 else self.bytes[list(chr(-1 - s).encode())].tolist())]

    def _by_rounds(self, words: list[str]) -> list[list[int]]:
        symbols = np.array([self.characters.get(c, -1 - ord(c)) for w in words for c in w], np.int64)  # below 0: no piece
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pair, pairs), len(self.pair) - 1)
            real = (self.pair[at] == pairs) & (word[:-1] == word[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
            rank = np.append(np.where(real, self.rank[at], NO_PAIR), NO_PAIR)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NO_PAIR
            if over.any():  # these words have no pair left
                done.append((word[over], symbols[over]))
                symbols, word, rank, best = symbols[~over], word[~over], rank[~over], best[~over]
                if not len(symbols):
                    break
                at = np.append(at, 0)[~over]
            else:
                at = np.append(at, 0)
            found = np.flatnonzero(rank == best)
            new_word = np.append(True, word[found[1:]] != word[found[:-1]])
            # Of overlapping pairs in a row, every other one from the left merges.
            run_start = np.append(True, np.diff(found) != 1) | new_word
            place = np.arange(len(found))
            in_run = place - np.maximum.accumulate(np.where(run_start, place, 0))
            merge = found[new_word | (self.at_once[at[found]] & self._all_at_once(at[found], new_word) & (in_run % 2 == 0))]
            symbols[merge] = self.merged[at[merge]]
            keep = np.ones(len(symbols), bool)
            keep[merge + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return [[] for _ in words]
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        ids = symbols[order].tolist()
        out = [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        for k in np.unique(word[symbols < 0]).tolist():  # characters that are no pieces become bytes
            out[k] = [x for s in out[k] for x in ([s] if s >= 0 else self.bytes[list(chr(-1 - s).encode())].tolist())]
        return out

    def _all_at_once(self, at: np.ndarray, new_word: np.ndarray) -> np.ndarray:
        """Whether all of a word's best pairs are such that may merge at once."""
        starts = np.flatnonzero(new_word)
        return np.repeat(np.minimum.reduceat(self.at_once[at], starts), np.diff(np.append(starts, len(at))))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, with its leading space; bytes that are no UTF-8 become U+FFFD."""
        shown = [self.shown[k] for k in ids]
        if None not in shown:
            return "".join(shown)
        out = b"".join(bytes([self.byte_of[k]]) if s is None else s.encode() for k, s in zip(ids, shown, strict=True))
        return out.decode("utf-8", "replace")


class WordEncoder:
    """Encodes and decodes texts by their words, remembering the words it has met."""

    def __init__(self, path: str, remembered: int = 300_000):
        self.model, self._remembered = MergeModel(path), remembered
        self._known: dict[str, tuple[int, str, str]] = {}  # number of ids, ids as text, decoded word

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text: number of ids, the decimal ids joined by commas, the decoded text."""
        known = self._known
        split = [self.model.words(t) for t in texts]
        new = list(set().union(*split) - known.keys())
        for w, ids in zip(new, self.model.encode_words(new), strict=True):
            known[w] = len(ids), ",".join(map(str, ids)), self.model.decode(ids)
        for words in split:
            if words:
                counts, ids, decoded = zip(*map(known.__getitem__, words), strict=True)
                yield sum(counts), ",".join(ids), "".join(decoded)[1:]
            else:
                yield 0, "", ""
        if len(known) > self._remembered:  # the words met first are the frequent ones
            for w in new:
                del known[w]


def encode_and_decode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``key, n_tokens, ids, decoded``, one for each row of ``docs``.

    ``ids`` are decimal and joined by commas. Null and empty texts have no ids and decode to
    an empty text; null and repeated keys keep their rows. Other columns are ignored.
    """
    return _by_word(docs, model, key, text, "ids string, decoded string", lambda x: x)


def _by_word(docs: DataFrame, model: str, key: str, text: str, columns: str, value) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model)
        for batch in balanced(batches, "text", GROUP_BYTES):
            rows = [(n, value(ids), value(decoded)) for n, ids, decoded in encoder.encode(batch.column("text").to_pylist())]
            counts, first, second = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(counts, pa.int64()), pa.array(first, pa.string()), pa.array(second, pa.string())],
                names=["key", "n_tokens", *names])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, n_tokens long, {columns}").withColumnRenamed("key", key)


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its number of ids and digests of its ids and of its decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return _by_word(docs, tokenizer_file("piece_bpe_32k.model"), "doc_id", "text", "ids_sha256 string, decoded_sha256 string",
                    lambda x: hashlib.sha256(x.encode()).hexdigest())
