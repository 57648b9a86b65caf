"""Encoding, counting and packing of tokens against the tokenizer libraries."""

import random
import zlib

import numpy as np
import pytest

from lakeload.llm.best_fit import best_fit, pack_best_fit
from lakeload.llm.encoding import Encoder, tokenizer_file
from lakeload.llm.packing import pack, sequences
from lakeload.llm.sentencepiece_bpe import WordEncoder, encode_and_decode
from lakeload.llm.token_counts import count_tokens, parts

PARTS = ["a", "b", " ", "  ", "\n", "\t", " the", "é", "▁", "😀", "ing", "　", "123", "'s", "<|endoftext|>", "<s>", "​", "!!", " " * 17, " " * 40]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that mix odd spaces, signs and special strings."""
    r = random.Random(7)
    return ["", " ", "a" * 3000, " " * 999, "haha" * 400, *("".join(r.choices(PARTS, k=r.randint(0, 40))) for _ in range(500))]


@pytest.fixture(scope="module")
def byte_level():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def rows(spark, texts):
    """Documents with a clashing column, a null text and a repeated row."""
    data = [(k, t, "x") for k, t in enumerate(texts)] + [(-1, None, "x"), (0, texts[0], "x")]
    return spark.createDataFrame(data, "doc_id long, text string, key string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(texts, name):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    wanted = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in Encoder(path).encode(texts)] == wanted


def test_parts_of_a_text_have_its_tokens(texts):
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    text = "It is one, two or more words. " * 50 + " ".join(texts)
    assert "".join(parts(text, 100)) == text and len(list(parts(text, 100))) > 10
    assert sum(map(len, encoder.encode(list(parts(text, 100))))) == len(next(encoder.encode([text])))


def test_counts(spark, texts, byte_level):
    got = sorted(map(tuple, count_tokens(rows(spark, texts), tokenizer_file("byte_bpe_50k.json")).collect()))
    one = lambda k, t: (k, len(t.encode()), len(byte_level.encode(t, add_special_tokens=False).ids))
    assert got == sorted([(-1, 0, 0), one(0, texts[0]), *(one(k, t) for k, t in enumerate(texts))])
    assert count_tokens(rows(spark, texts).limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_sentencepiece_round_trip(spark, texts):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    wanted = [(len(i), ",".join(map(str, i)), library.decode(i)) for i in library.encode(texts)]
    assert list(WordEncoder(model).encode(texts)) == wanted
    few = WordEncoder(model, remembered=3)
    assert [x for t in texts for x in few.encode([t])] == wanted
    got = {r["doc_id"]: tuple(r)[1:] for r in encode_and_decode(rows(spark, texts), model).collect()}
    assert got == {-1: (0, "", ""), **dict(enumerate(wanted))}


def test_packing_loses_nothing(spark, texts, byte_level):
    docs = rows(spark, texts).repartition(5)
    pieces = pack(docs, tokenizer_file("byte_bpe_50k.json"), window=64).cache()
    wanted = {k: [*byte_level.encode(t, add_special_tokens=False).ids, 1] for k, t in [(-1, ""), *enumerate(texts)]}
    for p in pieces.collect():
        ids = wanted[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["ids"] == ids and p["doc_tokens"] == len(wanted[p["doc_id"]])
        assert p["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert p["offset"] + p["length"] <= 64
    whole = {r["sequence_id"]: r["ids"] for r in sequences(pieces).collect()}
    total = sum(map(len, wanted.values())) + len(wanted[0])
    assert sorted(whole) == list(range(-(-total // 64)))
    assert all(len(ids) == 64 for n, ids in whole.items() if n < len(whole) - 1)
    assert sum(map(len, whole.values())) == total
    assert pack(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_fullest_row_that_has_room():
    r = random.Random(3)
    lengths = [r.randint(1, 50) for _ in range(400)]
    room, wanted = [], []
    for k in sorted(range(400), key=lambda k: (-lengths[k], k)):
        fits = [(free, n) for n, free in enumerate(room) if free >= lengths[k]]
        n = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(50)
            wanted.append([])
        room[n] -= lengths[k]
        wanted[n].append(k)
    got = best_fit(lengths, 50)
    assert sorted(k for row in got for k in row) == list(range(400))
    assert sorted(sum(lengths[k] for k in row) for row in got) == sorted(sum(lengths[k] for k in row) for row in wanted)


def test_training_rows_restore_every_document(spark, texts, byte_level):
    width, found = 128, {}
    for r in pack_best_fit(rows(spark, texts[1:]), tokenizer_file("byte_bpe_50k.json"), width=width).collect():
        ids, positions, ends = np.frombuffer(r["ids"], "<u2"), np.frombuffer(r["positions"], "<u2"), r["segment_ends"]
        assert len(ids) == len(positions) == width and not ids[ends[-1]:].any()
        for key, start, a, b in zip(r["keys"], r["starts"], ends, ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault((key, start), ids[a:b].tolist())
    for key, text in enumerate(texts[1:]):
        got = [x for (k, _), ids in sorted(found.items()) if k == key for x in ids]
        assert got == [*byte_level.encode(text, add_special_tokens=False).ids, 1]


def test_long_runs_of_white_space(byte_level):
    for run in (" " * 1_000_000, "a " + "\n" * 1_000_000 + "b"):
        (ids,) = Encoder(tokenizer_file("byte_bpe_50k.json")).encode([run])
        assert ids.tolist() == byte_level.encode(run, add_special_tokens=False).ids


def test_long_words_merge_like_short_ones(monkeypatch):
    import sentencepiece

    from lakeload.llm import sentencepiece_bpe

    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(3)
    words = ["".join(r.choices(alphabet, k=n)) for alphabet in ("ab", "etaoinshr", "é日a😀", "aaab") for n in (1, 2, 5, 60, 700)]
    monkeypatch.setattr(sentencepiece_bpe, "LONG_WORD", 0)
    assert [ids for _, ids, _ in WordEncoder(path).encode(words)] == [",".join(map(str, library.encode(w))) for w in words]
    monkeypatch.setattr(sentencepiece_bpe, "LONG_WORD", 2_000)
    blob = "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    ((count, ids, decoded),) = WordEncoder(path).encode([blob])
    assert ids == ",".join(map(str, library.encode(blob))) and decoded == blob


def test_vocabularies_beyond_16_bits(spark, tmp_path):
    import json

    words = {f"w{k}": k for k in range(70_000)}
    path = tmp_path / "words.json"
    path.write_text(json.dumps({"version": "1.0", "added_tokens": [], "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "decoder": None,
                                "truncation": None, "padding": None, "model": {"type": "WordLevel", "vocab": words, "unk_token": "w0"}}))
    docs = spark.createDataFrame([(1, "w69999 w5"), (2, "w65536")], "doc_id int, text string")
    pieces = {p.doc_id: list(p.ids) for p in pack(docs, str(path)).collect()}
    assert pieces == {1: [69_999, 5, 1], 2: [65_536, 1]}
    (row,) = pack_best_fit(docs.coalesce(1), str(path), width=8).collect()
    assert list(row["keys"]) == [1, 2] and np.frombuffer(row.ids, "<u4").tolist() == [69_999, 5, 1, 65_536, 1, 0, 0, 0]
