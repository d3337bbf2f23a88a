"""Byte-pair encoding, ranked search and hard negatives, against libraries, SQL and plain loops."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.test_texts import ODD, docs_of
from txnlake.llm.byte_pairs import BytePairs, encode_bytes
from txnlake.llm.hard_negatives import mine_negatives
from txnlake.llm.search import BENCHMARK_MATCHES_SQL, benchmark_matches, build_index, search, term_statistics
from txnlake.llm.texts import tokenizer_file


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_pairs_merge_like_the_library(library):
    random = np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", "　", "\x85", "\x1c", "a", "the", " don't", "'s", "'ll", "'", "'since", "é", "日本", "<|endoftext|>", "<|endo", "12", "²", "!?", "🙂"]
    texts = ["".join(random.choice(parts, random.integers(0, 25))) for _ in range(3000)]
    texts += [*ODD, " " * 300_000 + "a", "ab" * 200_000, "\n" * 99_999, "word and word " * 100_000]
    own = BytePairs(tokenizer_file("byte_bpe_50k.json"))
    ids, counts = own.encode(pa.array(texts))
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert own.decode(ids, counts) == texts
    assert own.decode(np.array([0, 128], np.int32), np.array([1, 1]))[1] == "�"  # half a character


def test_encoded_rows_keep_ids_and_repeats(spark, library):
    docs = docs_of(spark, [*ODD, None, "same", "same"])
    rows = encode_bytes(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert Counter((r.id, tuple(r.ids), r.decoded) for r in rows) == Counter(
        (d.doc_id, tuple(library.encode(d.text or "").ids), d.text or "") for d in docs.collect()
    )
    assert encode_bytes(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def ranked_by_hand(docs, items, top):
    """Scores of every document for every item, as the sum over the item's terms."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(total, 1)
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in x for _, x in counts) + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m)) if c[t] else 0
            if score > 0:
                scored.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return out


def test_search_ranks_like_scoring_everything(spark):
    random = np.random.default_rng(7)
    texts = [" ".join(f"W{min(random.zipf(1.3), 60)}" for _ in range(random.integers(1, 80))) for _ in range(150)]
    texts += [*texts[:20], "", None, "...", "É é ß w1", "w2 " * 200_000]
    items = [(1, "w1 w2-w2 W7 é"), (2, "w40 w41 nowhere"), (3, None), (4, "?"), (5, "w3"), (6, "w59 w60 w1 w1 w1")]
    docs, asked = docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    n_docs, n_terms = term_statistics(docs)
    for part in (10_000, 16):
        index = build_index(docs, n_docs, n_terms, part_docs=part)
        found = search(index, asked.unionByName(asked), n_docs, top=7, block=2)
        assert sorted(tuple(r) for r in found.collect()) == ranked_by_hand(list(enumerate(texts)), items, 7)
    nothing = docs.limit(0)
    assert term_statistics(nothing) == (0, 0)
    assert search(build_index(nothing, 0, 0), asked, 0).count() == 0
    assert search(index, asked.limit(0), n_docs).count() == 0


def test_benchmark_matches_equal_their_sql(spark, sf0001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf0001}/{name}.parquet')")
    assert sorted(tuple(r) for r in benchmark_matches(spark, sf0001).collect()) == sorted(con.execute(BENCHMARK_MATCHES_SQL).fetchall())


def mined_by_hand(rows, positives, negatives):
    whole = {i: (label, np.floor(256 * np.array(v, float))) for i, label, v in rows}
    out = []
    for a in (i for i in whole if i % 5 == 0):
        scored = sorted((-int(whole[a][1] @ v), i, label == whole[a][0]) for i, (label, v) in whole.items() if i != a)
        for s, p, _ in [x for x in scored if x[2]][:positives]:
            near = [(i, -n) for n, i, same in scored if not same and 50 * -s <= 100 * -n <= 95 * -s][:negatives]
            out += [(a, p, k, i, -s, n) for k, (i, n) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 1e5])
def test_hard_negatives_equal_a_full_ranking(spark, scale):
    random = np.random.default_rng(9)
    rows = [(i, int(random.integers(4)), [float(x) for x in (random.integers(-3, 6, 4) / 4 * scale)]) for i in range(160)]
    odd = [(500, None, [1.0] * 4), (505, 1, None), (510, 1, [1.0, None, 1.0, 1.0]), (515, 2, [math.inf, 0.0, 0.0, 0.0]), (None, 1, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    for size in (1000, 13):  # whole, and in blocks of rows and anchors
        found = mine_negatives(table, F.col("vec_id") % 5 == 0, block=size, anchor_block=size)
        assert sorted(tuple(r) for r in found.collect()) == mined_by_hand(rows, 5, 3)
    assert mine_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
