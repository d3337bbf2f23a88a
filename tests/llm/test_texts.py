"""Operators that score, count or encode single texts."""

import math
import os
import re
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from txnlake.llm import texts as texts_module
from txnlake.llm.pieces import ChunkTable, digests, encode_texts
from txnlake.llm.quality import Calibration, score_quality, train_quality
from txnlake.llm.texts import hash_words, tokenizer_file
from txnlake.llm.token_counts import ByteTokenizer, count_tokens
from txnlake.llm.toxicity import ToxicityModel, segments, toxic_passages, train_toxicity

#: Made-up texts with blanks, markers, special strings and letters that tokenizers treat specially.
ODD = [
    "", " ", "   ", "a", " a", "a ", "  a   b  ", "a\n\nb\t c", "▁a ▁ b▁", "<s> </s> <unk>", "ﬁ ½ İ ß", "don't we'll 12 345",
    "日本語のテキスト 日本語", "a<|endoftext|>b <|endoftext|>", " x　y", "é" * 50, "word " * 400, "\x00\x01", "🙂🙃 🙂",
]
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def docs_of(spark, texts, first=0):
    """Rows with clashing extra columns, to show that these play no part."""
    rows = [(first + i, t, "x", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, score double")


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    texts = [*ODD, None, "AbC abc ABC", "x" * 300]
    for size in (1 << 20, 16):
        monkeypatch.setattr(texts_module, "PIECE_BYTES", size)
        monkeypatch.setattr(texts_module, "_POWER", texts_module._powers(int(texts_module._BASE), size + 1))
        monkeypatch.setattr(texts_module, "_INVERSE", texts_module._powers(pow(int(texts_module._BASE), -1, 2**64), size + 1))
        hashes, counts = hash_words(pa.array(texts))
        flat = [w for t in texts for w in words(t)]
        assert counts.tolist() == [len(words(t)) for t in texts]
        seen = dict(zip(flat, hashes.tolist()))
        assert [seen[w] for w in flat] == hashes.tolist() and len(set(seen.values())) == len(seen)


def test_chunks_encode_like_whole_texts():
    table = ChunkTable(tokenizer_file("piece_bpe_32k.model"))
    assert table.separable
    ids, counts, decoded = table.encode(ODD)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [table.model.encode(t) for t in ODD]
    assert decoded == [table.model.decode(table.model.encode(t)) for t in ODD]


def test_encoding_keeps_nulls_and_repeats(spark):
    docs = docs_of(spark, ["a b", "a b", None]).unionByName(docs_of(spark, ["a b"]))
    rows = digests(encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(0, 2), (0, 2), (1, 2), (2, 0)]
    assert digests(encode_texts(docs.limit(0), tokenizer_file("piece_bpe_32k.model"))).count() == 0


def test_token_counts_match_the_tokenizers_library():
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(file), ByteTokenizer(file)
    long = [" ".join(ODD) * 5, "x" * 900 + " y" * 90, "<|endoftext|>" * 60, "\n \n" * 200 + "end", "ab cd\n" * 300]
    for text in ODD + long:
        expected = len(library.encode(text, add_special_tokens=False))
        for chunk, overlap in ((32_768, 512), (64, 32), (100, 8)):
            assert own.count(text, chunk, overlap) == expected, (text[:30], chunk)


def test_token_counts_of_null_and_empty(spark):
    rows = count_tokens(docs_of(spark, [None, "", "é"]), tokenizer_file("byte_bpe_50k.json")).orderBy("id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in rows] == [(0, 0), (0, 0), (2, 1)]


def test_segments_are_all_maximal_runs():
    def slow(scores, start=0):
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return slow(scores[:a], start) + [(start + a, start + b, best[0])] + slow(scores[b:], start + b)

    random = np.random.default_rng(5)
    for _ in range(60):
        scores = random.integers(-50, 40, 12).astype(float) + random.random(12) / 100
        found = segments(scores)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in slow(scores.tolist())]
        assert np.allclose([s for *_, s in found], [s for *_, s in slow(scores.tolist())])


def test_many_scattered_segments_take_linear_time():
    scores = np.where(np.arange(3_000_000) % 20 == 0, 3.0, -0.7)
    assert len(segments(scores)) == 150_000


def test_every_toxic_passage_counts():
    """Made-up words: three of them are toxic; saying them again in the same passage is no further evidence."""
    toxic = ["bada", "badb", "badc"]
    keys = np.sort(np.unique(hash_words(pa.array([" ".join(toxic)]))[0]))
    none = (np.zeros(0, np.uint64), np.zeros(0))
    model = ToxicityModel((none[0],) * 3 + (keys,), (none[1],) * 3 + (np.full(3, 4.0),), -0.7, 1.0, 1.0, Calibration((1.0,), 0.0))
    filler, passage = " ".join(f"w{i}" for i in range(200)), " ".join(toxic)
    (twice, late, again), = [model.passages(pa.array([
        f"{passage} {filler} {passage}", f"bada {filler} badb {filler} badc {filler} {passage}", f"{filler} {passage} {passage}",
    ]))]
    assert [(a, b) for a, b, _ in twice] == [(0, 3), (203, 206)]
    assert (603, 606) in [(a, b) for a, b, _ in late]
    # Three first uses at 4.0 each, and three repeats that count as unseen words at -0.7.
    assert [(a, b) for a, b, _ in again] == [(200, 206)] and again[0][2] == pytest.approx(9.9 - math.log(206))


def test_blank_runs_of_any_length_are_counted():
    own = ByteTokenizer(tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for text in (" " * 1_000_000, "\n" * 1_500_000, "a" + " " * 30_000 + "b" + "\n" * 20_000 + "<|endoftext|>" + " \n" * 9_000 + "x", "two words " * 300_000):
        assert own.count(text, 32_768, 512) == len(library.encode(text, add_special_tokens=False).ids)


def labelled(spark, marked, plain, n=400):
    """Made-up texts of random words, a quarter of which are changed by ``marked``, with their labels."""
    random = np.random.default_rng(1)
    rows = []
    for i in range(n):
        text = " ".join("".join(random.choice(list("aeinrst"), 5)) for _ in range(60))
        rows.append((i, marked(text) if i % 4 == 0 else text, plain if i % 4 else 1 - plain))
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int")


def test_toxic_texts_are_told_apart(spark):
    data = labelled(spark, lambda t: t[:150] + " zzvile" + t[150:154] + " " + t[154:], 0)
    model = train_toxicity(data, data.where("doc_id % 3 > 0"), "label")
    held = toxic_passages(data, model).join(data.where("doc_id % 3 = 0").select("doc_id", "label"), F.col("id") == F.col("doc_id"))
    assert held.where((F.col("score") >= 0.5).cast("int") == F.col("label")).count() >= 0.97 * held.count()
    odd = toxic_passages(docs_of(spark, [None, "", "zzvile zzvile"]), model).orderBy("id").collect()
    assert [len(r.passages) for r in odd] == [0, 0, 1] and odd[0].score == odd[1].score < 0.5


def test_poor_texts_are_told_apart(spark):
    data = labelled(spark, lambda t: t.replace(" ", "%% "), 1)
    model = train_quality(data, data.where("doc_id % 3 > 0"), "label")
    held = score_quality(data, model).join(data.where("doc_id % 3 = 0").select("doc_id", "label"), F.col("id") == F.col("doc_id"))
    assert held.where((F.col("score") >= 0.3).cast("int") == F.col("label")).count() >= 0.95 * held.count()
    odd = [r.score for r in score_quality(docs_of(spark, [None, "", "x"]), model).orderBy("id").collect()]
    assert odd[0] == odd[1] and all(0 <= s <= 1 for s in odd)


def test_classifiers_without_labels_give_the_same_score_to_all(spark):
    docs, none = docs_of(spark, ["a b", None]), spark.createDataFrame([], "doc_id bigint, label int")
    for scored in (toxic_passages(docs, train_toxicity(docs, none, "label")), score_quality(docs, train_quality(docs, none, "label"))):
        assert {r.score for r in scored.collect()} == {0.5}


def test_tokenizers_are_found_by_environment():
    assert os.path.exists(tokenizer_file("piece_bpe_32k.model"))
