"""Exact token ids of whole texts, in batches of about equal bytes.

Byte-level BPE vocabularies that cut texts the usual way are encoded by their ranks with
``tiktoken``, which gives the ids of the ``tokenizers`` library several times faster; every
other tokenizer file is encoded by ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, spaces.
BYTE_LEVEL_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space beyond this length exceed what the faster library can match.
LONG_RUN = 100_000
#: A single space between two visible characters always starts a new cut, so no token crosses it.
SAFE_SPACE = re.compile(r"(?<=[\w.,;:!?]) (?=\w)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as a ``tokenizers`` file does by default, without adding special tokens.

    Special strings inside a text become their special tokens. ``splits_at_spaces`` tells
    whether a text may be cut at ``SAFE_SPACE`` (before the space) without changing its ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        ranks = _byte_ranks(settings)
        self.splits_at_spaces = ranks is not None
        if ranks is not None:
            import tiktoken

            special = {t["content"]: t["id"] for t in settings["added_tokens"]}
            self._path, self._whole = path, None
            self._by_rank = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_CUTS, mergeable_ranks=ranks, special_tokens=special)
        else:
            self._whole = _library_tokenizer(path)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if self.splits_at_spaces:
            for text in texts:
                if len(text) > LONG_RUN and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_RUN:
                    self._whole = self._whole or _library_tokenizer(self._path)
                    yield np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield self._by_rank.encode_to_numpy(text, allowed_special="all")
        else:
            for e in self._whole.encode_batch_fast(texts, add_special_tokens=False):
                yield np.array(e.ids, np.uint32)


def _library_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_ranks(settings: dict) -> dict[bytes, int] | None:
    """Tokens as bytes with their merge order, or None if ids or cuts do not follow the usual rules."""
    model, pre, added = settings["model"], settings.get("pre_tokenizer") or {}, settings.get("added_tokens") or []
    plain = (model["type"] == "BPE" and settings.get("normalizer") is None and pre.get("type") == "ByteLevel"
             and not pre.get("add_prefix_space") and pre.get("use_regex", True) and not model.get("ignore_merges")
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback"))
             and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]) for t in added))
    if not plain:
        return None
    # Byte-level files write printable bytes as themselves and the others as characters from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    vocabulary, special = model["vocab"], {t["content"] for t in added}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    return {bytes(byte[c] for c in token): k for token, k in vocabulary.items() if token not in special}


def balanced(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text each, at least one row per batch."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
