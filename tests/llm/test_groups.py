"""Operators that compare texts with each other, with test items, notices or rules."""

import hashlib
import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_copies
from tests.llm.test_texts import docs_of, words
from txnlake.llm import jaccard
from txnlake.llm.decontamination import leaked_items, without_leaks
from txnlake.llm.fingerprints import edited_fingerprints, shared_passages
from txnlake.llm.jaccard import alike_groups, link
from txnlake.llm.licenses import detect_licenses, scan_licenses
from txnlake.llm.texts import stored
from txnlake.llm.urls import host_reputation, judge_urls, registered_domain


def near_copies(seed, n=60):
    """Made-up texts: chains of copies that differ in a few words, short ones, exact repeats and loners."""
    random = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        if out and random.random() < 0.6:
            copy = out[random.integers(len(out))].split(" ")
            for _ in range(random.integers(0, 4)):
                copy[random.integers(len(copy))] = f"n{random.integers(50)}"
            out.append(" ".join(copy))
        else:
            out.append(" ".join(f"w{random.integers(200)}" for _ in range(random.choice([1, 2, 3, 9, 12, 40, 150]))))
    return [*out, "", None, "One TWO", "one two"]


def groups_by_hand(texts, n, percent):
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_alike_groups_match_all_pairs(spark, n, percent):
    texts = near_copies(n)
    found = sorted(tuple(r) for r in alike_groups(docs_of(spark, texts), n, percent).collect())
    assert found == groups_by_hand(texts, n, percent)


def test_groups_of_many_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    texts = near_copies(11, 90)
    found = sorted(tuple(r) for r in alike_groups(docs_of(spark, texts), 3, 90).collect())
    assert found == groups_by_hand(texts, 3, 90)


def test_a_task_holds_two_blocks_at_most(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    held, link_blocks = [], jaccard._link_blocks

    def counted(members, percent):
        held.append(members.groupBy("grp", "block").count().agg({"count": "max"}).first()[0])
        return link_blocks(members, percent)

    monkeypatch.setattr(jaccard, "_link_blocks", counted)
    sets = [(1, i, [i * 100 + k for k in range(20)]) for i in range(96)] + [(1, 96, [*range(19), 99])]
    members = spark.createDataFrame(sets, "grp bigint, node bigint, rows array<bigint>")
    found = {r.node: r.component for r in jaccard._linked_nodes(members, 90).collect()}
    assert found == {i: i % 96 for i in range(97)} and max(held) < 48


def test_candidates_are_alike_sets_and_few_others():
    random = np.random.default_rng(8)
    common = random.integers(0, 2**64, 100, dtype=np.uint64)
    # Made-up sets: many that share a third of their elements, and for every tenth one that is just 80 % alike.
    sets = [np.unique(np.concatenate([common, random.integers(0, 2**64, 200, dtype=np.uint64)])) for _ in range(300)]
    pairs = [(i, len(sets) + k) for k, i in enumerate(range(0, 300, 10))]
    sets += [np.unique(np.concatenate([random.permutation(sets[i])[:267], random.integers(0, 2**64, 33, dtype=np.uint64)])) for i, _ in pairs]
    found = [jaccard.Segments(80).keys(s) for s in sets]
    rows = [np.concatenate([k for k, _ in found]), np.repeat(np.arange(len(sets)), [len(k) for k, _ in found]), np.concatenate([a for _, a in found])]
    order = np.argsort(rows[0], kind="stable")
    for size in (len(order), 100):
        batches = [pa.RecordBatch.from_arrays([pa.array(r[order[at : at + size]]) for r in rows], ["segment", "node", "ahead"]) for at in range(0, len(order), size)]
        edges = {tuple(sorted(e.values())) for b in jaccard._candidates(iter(batches)) for e in b.to_pylist()}
        assert edges >= set(pairs) and len(edges) < 2 * len(pairs)


def test_crowded_segments_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD", 3)
    texts = near_copies(17, 90)
    found = sorted(tuple(r) for r in alike_groups(docs_of(spark, texts), 5, 80).collect())
    assert found == groups_by_hand(texts, 5, 80)


def test_copies_go_from_80_percent_on(spark):
    text = [f"w{i}" for i in range(200)]
    # Made-up copies with 3 and with 9 words changed, whose five-word shingles are 86 % and 63 % alike.
    copies = [" ".join("x" if i % 20 == 10 and i < 20 * n else w for i, w in enumerate(text)) for n in (0, 3, 9)]
    assert {r.doc_id for r in drop_copies(spark, docs_of(spark, copies), "").collect()} == {0, 2}


def test_one_row_of_each_group_of_copies_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(5, long), (5, long), (None, long), (3, long + " end"), (7, "another text"), (7, "another text"), (7, "a third text"),
            (None, "without an id"), (None, "without an id"), (8, ""), (9, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, component_id string, id string")
    kept = drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "without an id"), (3, long + " end"), (7, "a third text"), (7, "another text"), (8, ""), (9, ""),
    ]


def test_signature_tree_finds_what_all_pairs_do(monkeypatch):
    random = np.random.default_rng(3)
    base = np.unique(random.integers(0, 2**63, 90, dtype=np.uint64))
    sets = [np.unique(np.concatenate([random.permutation(base)[: random.integers(70, 91)], random.integers(0, 2**63, 4, dtype=np.uint64)])) for _ in range(150)]
    expected = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            expected = [expected[a] if g == expected[b] else g for g in expected]
    for bits in (1 << 15, 64):
        monkeypatch.setattr(jaccard, "BITS", bits)
        both = {*zip(link(sets, 85).tolist(), expected)}
        assert len(both) == len(set(expected)) == len({a for a, _ in both})


def test_leaked_items(spark):
    item = " ".join(f"q{i}" for i in range(30))
    almost = item.replace("q29", "changed")
    half = " ".join(item.split()[:15])
    texts = ["start " * 50 + item.upper() + "! end", "x, " + almost, half + " y", None, "", "one two", "one two three", "x, " + almost]
    docs = docs_of(spark, texts)
    items = spark.createDataFrame([(1, item), (2, "One, two."), (3, None), (4, ""), (None, item)], "item_id long, text string")
    found = leaked_items(docs, items).collect()
    assert sorted((r.item or 0, round(r.containment, 2)) for r in found) == [(0, 0.96), (0, 1.0), (1, 0.96), (1, 1.0), (2, 1.0)]
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 6}
    assert without_leaks(docs, items.limit(0)).count() == len(texts)


def test_fingerprints_of_edited_texts(spark):
    texts = [" ".join(f"a{(i * j) % 97}" for j in range(40 + i)) for i in range(9)] + ["", None, "é ü", "x"]
    rows = edited_fingerprints(docs_of(spark, texts, first=5)).orderBy("id").collect()
    plain = [t or "" for t in texts]
    for i, (text, row) in enumerate(zip(plain, rows)):
        moved = len(text) // 4
        edited = text[: len(text) - moved] + plain[(i + 1) % len(plain)][:moved]
        assert (row.id, row.n_chars, row.edited_sha256) == (i + 5, len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == 1.0 if edited == text else 0 <= row.near_edited < 1
    again = docs_of(spark, ["same text here now ok", "same text here now ok"])
    twice = edited_fingerprints(again.unionByName(again)).collect()
    assert len(twice) == 4 and len({r.fingerprint for r in twice}) == 1
    assert edited_fingerprints(again.limit(0)).count() == 0


def test_shared_passages_are_found_where_they_stand(spark):
    random = np.random.default_rng(2)
    text = [[f"v{random.integers(10**6)}" for _ in range(400)] for _ in range(3)]
    passage = [f"p{i}" for i in range(60)]
    docs = docs_of(spark, [" ".join(text[0][:100] + passage + text[0][100:]), " ".join(text[1]), None, ""])
    sought = docs_of(spark, [" ".join(text[2][:7] + passage + text[2][7:])], first=9)
    (found,) = shared_passages(sought, docs.unionByName(docs)).collect()
    assert (found.sought_id, found.id, found["from"] - found.sought_from) == (9, 0, 93)
    assert 100 <= found["from"] <= 105 and 150 <= found.to <= 156


def test_likeness_counts_every_anchor(spark):
    words_ = [f"x{i}" for i in range(4000)]
    rows = edited_fingerprints(docs_of(spark, [" ".join(words_), " ".join(words_[:3000])])).orderBy("id").collect()
    assert 0.7 < rows[0].near_next < 0.8 and len(rows[0].fingerprint) > 8 * 2000


def test_url_rules_and_reputation(spark):
    urls = [
        "http://A.example.net/en/1", "http://example.net/fr/", "https://x.example.com/de/?q", "http://b.org/fr/x", "http://b.org?x=/fr/",
        None, "no host", "http://spam.example.org/a", "http://fine.example.org/a", "http://notexample.net", "http://net/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("spam.example.org", 1)] * 40 + [("fine.example.org", 0)] * 60 + [("new.example.org", 1), ("x", None)]
    reputation = host_reputation(spark.createDataFrame(seen, "host string, outcome int"))
    rates = {r.host: r.rate for r in reputation.collect()}
    assert rates["fine.example.org"] < rates["new.example.org"] < rates["spam.example.org"]
    assert 0 < rates["x"] < 1  # its only page has no label, so the overall rate counts
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, reputation).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/fr/", "net/", "block"),
        2: ("x.example.com", "/de/", "example.com/de/", "block"), 3: ("b.org", "/fr/x", "org/fr/", "allow"),
        4: ("b.org", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("spam.example.org", "/a", None, "block"), 8: ("fine.example.org", "/a", None, "allow"),
        9: ("notexample.net", "", None, "allow"), 10: ("net", "/", "net/", "block"),
    }


def test_sites_under_one_registry_are_judged_apart(spark):
    hosts = ["a.bad.co.uk", "good.co.uk:80", "10.0.0.1", "10.1.0.1:8080", "x.example.com", "uk", "", "co.uk", "new.bad.co.uk"]
    domains = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", registered_domain(F.col("host")).alias("d"))
    assert [r.d for r in domains.collect()] == ["bad.co.uk", "good.co.uk", "10.0.0.1", "10.1.0.1", "example.com", "uk", "", "co.uk", "bad.co.uk"]
    seen = [("a.bad.co.uk", 1)] * 60 + [("good.co.uk", 0)] * 60 + [("new.bad.co.uk", None), ("new.good.co.uk", None)]
    rates = {r.host: r.rate for r in host_reputation(spark.createDataFrame(seen, "host string, outcome int")).collect()}
    assert rates["new.good.co.uk"] < 0.3 < 0.7 < rates["new.bad.co.uk"]


def test_usual_license_headers_are_told_apart(spark):
    headers = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
        " * Licensed under the MIT License. See LICENSE in the project root for license information.": "MIT",
        "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "LGPL-3.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "GPL-3.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991": "GPL-2.0",
        "The license of a car is general and public": None,
    }
    files = spark.createDataFrame([(f"{i}/x", text) for i, text in enumerate(headers)], "path string, text string")
    found = {r.path: r.license for r in scan_licenses(files).collect()}
    assert [found[f"{i}/x"] for i in range(len(headers))] == list(headers.values())


def test_lines_are_compared_without_shuffling_their_terms(spark):
    notices = spark.createDataFrame([("MIT", "Released under the MIT License")], "license string, notice string")
    files = spark.createDataFrame([("a", "the the License MIT\nReleased under under the MIT License, own own words"), ("b", "the words")], "path string, text string")
    found = detect_licenses(files, notices, 0.1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == ["license", "path"]

    lines = [("the", "the", "license", "mit"), ("released", "under", "under", "the", "mit", "license", "own", "own", "words"), ("the", "words")]
    notice = ("released", "under", "the", "mit", "license")
    def weight(term):
        return math.log(4 / (sum(term in line for line in lines if term in notice) + 1)) + 1
    def cosine(line):
        x, y = ({t: terms.count(t) * weight(t) for t in terms} for terms in (notice, line))
        return sum(x[t] * y.get(t, 0) for t in x) / math.hypot(*x.values()) / math.hypot(*y.values())
    best = {r.path: r.similarity for r in found.collect()}
    assert best == pytest.approx({"a": max(map(cosine, lines[:2])), "b": cosine(lines[2])})


def test_licenses_are_found_and_inherited(spark):
    text = "Words of its own about this and that\nmore words"
    files = [
        ("a/LICENSE", "Apache License\nApache License Version 2.0, January 2004"), ("a/b/c/x.py", text), ("a/b/d/y.py", "# Released under the MIT License.\n" + text),
        ("a/b/d/LICENSE", "This work is licensed under the GNU General Public License, version 3."), ("a/b/d/e/z.py", text), ("ab/x.py", text), ("top.py", ""), ("n.py", None),
    ]
    found = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("Apache-2.0", None), "a/b/c/x.py": ("Apache-2.0", "a/"), "a/b/d/y.py": ("MIT", None), "a/b/d/LICENSE": ("GPL-3.0", None),
        "a/b/d/e/z.py": ("GPL-3.0", "a/b/d/"), "ab/x.py": (None, None), "top.py": (None, None), "n.py": (None, None),
    }


def test_every_pipeline_stage_keeps_clean_documents(spark, tmp_path):
    # Made-up texts: prose, the same with symbols for poor ones and with a slur's stand-in for toxic ones.
    random = np.random.default_rng(7)
    vocabulary = [f"{a}{b}" for a in ("stone", "river", "light", "house", "green", "winter") for b in ("s", "ed", "ing", "ful", "ward", "like")]
    texts = [" ".join(random.choice(vocabulary, 60)) for _ in range(300)]
    poor = {i for i in range(300) if i % 10 == 3}
    toxic = {i for i in range(300) if i % 10 == 6}
    for i in poor:
        texts[i] = texts[i].replace(" ", " %%$# | ")
    for i in toxic:
        texts[i] += " vile zork filth" * 4
    item = " ".join(random.choice(vocabulary, 30))
    texts[0], texts[1] = f"{texts[0]} {item} {texts[1]}", texts[2]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_key string")
    labels = spark.createDataFrame([(i, int(i not in poor), int(i in toxic)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = set(range(300))
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:-1], (toxic, poor, {2}, {0}), strict=True):
        docs = stored(stage(spark, docs, str(tmp_path)), "kept")
        left -= gone
        assert docs.columns == ["doc_id", "text", "text_key"]
        assert {r.doc_id for r in docs.collect()} - {None} == left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in encoded.collect()} - {None} == left
