"""Ranked lexical search over an index whose postings are grouped by document length.

A document's length counts in its score only through a small integer, its normaliser.  The
documents of a part of the corpus with the same normaliser form a stratum.  The index lists, for
every term, the documents that hold it by stratum and, within a stratum, by how often they do.
What a term adds to a score is then the same for a whole run of documents and is computed once.
The highest frequency of each term in a stratum bounds what its documents can score: strata are
visited from the highest bound down, until no other can reach the best documents found so far.

Every part of the corpus is indexed where it lies, so no text is shuffled.  A search moves only
the postings of the terms asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.byte_pairs import gather
from txnlake.llm.texts import documents, map_texts, stored

#: What lies between terms: every ASCII character but letters and digits.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A null id travels as the smallest number, which also ranks it first among equal scores.
_NO_ID = -(2**63)
_POSTINGS = "part bigint, term string, norms array<int>, counts array<int>, docs array<bigint>"


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in one array, and how many each text has."""
    cut = pc.split_pattern_regex(texts.cast(pa.large_string()), BETWEEN_TERMS)
    words, ends = cut.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))])
    real = pc.not_equal(words, "")
    # Lower-casing comes last: it misreads arrays that are slices of others.
    return pc.ascii_lower(words.filter(real)), np.diff(np.concatenate([[0], np.cumsum(real)])[ends])


def term_statistics(docs: DataFrame, text_col: str = "text") -> tuple[int, int]:
    """Documents with at least one term, and all their terms."""

    def work(_: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        n = _terms(texts)[1]
        yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], ["docs", "terms"])

    counted = map_texts(docs.select(F.lit(0).alias("id"), text_col), work, "docs bigint, terms bigint", "id", text_col, rows=10_000)
    found = counted.agg(F.sum("docs"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def build_index(
    docs: DataFrame, n_docs: int, n_terms: int, id_col: str = "doc_id", text_col: str = "text", part_docs: int = 10_000
) -> DataFrame:
    """Postings of every term of every document: (part, term, norms, counts, docs).

    The arrays go together: the documents at the places ``docs`` of the part have the normalisers
    ``norms`` and hold the term ``counts`` times, in the order of normaliser, then falling count.
    The entry of the empty term lists all documents of the part by their ids instead.  A part has
    at most ``part_docs`` documents, so no term's postings in it grow with the corpus.
    """
    parts = [0]  # counted in each task

    def work(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, lengths = _terms(texts)
        coded = pa.concat_arrays([pa.array([""] * len(ids), pa.large_string()), words]).dictionary_encode()
        doc = np.concatenate([np.arange(len(ids)), np.repeat(np.arange(len(ids)), lengths)])
        keys, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(ids) + doc, return_counts=True)
        term, doc = keys // len(ids), keys % len(ids)
        norm = (25 + 75 * lengths.astype(np.int64) * n_docs // max(n_terms, 1))[doc]
        order = np.lexsort((doc, -counts, norm, term))
        order[: len(ids)] = np.arange(len(ids))  # the empty term comes first
        places = np.concatenate([ids.fill_null(_NO_ID).to_numpy(), doc[order[len(ids) :]]])
        bounds = pa.array(np.searchsorted(term, np.arange(len(coded.dictionary) + 1)).astype(np.int32))
        arrays = (norm[order].astype(np.int32), counts[order].astype(np.int32), places)
        part = np.full(len(coded.dictionary), (TaskContext.get().partitionId() << 32) + parts[0])
        parts[0] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), coded.dictionary.cast(pa.string()), *(pa.ListArray.from_arrays(bounds, pa.array(a)) for a in arrays)],
            ["part", "term", "norms", "counts", "docs"],
        )

    return map_texts(docs, work, _POSTINGS, id_col, text_col, rows=part_docs)


def _best(postings: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` documents of one part of the index for each item of one block.

    ``postings`` has the part's entries of all terms in use, with the items that use them, how
    often each does, and the term's weight.
    """
    everything = postings["term"] == ""
    ids = np.asarray(postings.loc[everything, "docs"].iloc[0], np.int64)
    postings = postings[~everything]
    if postings.empty:
        return pd.DataFrame({"item": [], "doc": [], "score": []})
    norms, counts, docs = (np.concatenate(postings[c].to_numpy()).astype(np.int64) for c in ("norms", "counts", "docs"))
    bounds = np.concatenate([[0], np.cumsum(postings["norms"].map(len))])
    # A run holds the documents of one stratum that have a term equally often.
    new_stratum = np.concatenate([[True], np.diff(norms) != 0])
    new_stratum[bounds[:-1]] = True
    first = np.flatnonzero(new_stratum | np.concatenate([[True], np.diff(counts) != 0]))
    size = np.diff(np.append(first, len(docs)))
    impact = 10**9 * counts[first] // (1000 * counts[first] + 8 * norms[first])
    strata, stratum = np.unique(norms[first], return_inverse=True)
    runs_of = np.searchsorted(first, bounds)
    terms_of: dict[int, list[tuple[int, int]]] = {}
    for i, (uses, weight) in enumerate(zip(postings["uses"], postings["weight"])):
        for use in uses:
            terms_of.setdefault(use["item"], []).append((i, use["n"] * weight))
    found = []
    for item, terms in terms_of.items():
        runs = np.concatenate([np.arange(runs_of[i], runs_of[i + 1]) for i, _ in terms])
        value = impact[runs] * np.repeat([w for _, w in terms], [runs_of[i + 1] - runs_of[i] for i, _ in terms])
        # The first run of a term in a stratum has its highest frequency there.
        highest = new_stratum[first[runs]]
        bound = np.zeros(len(strata), np.int64)
        np.add.at(bound, stratum[runs[highest]], value[highest])
        order = np.argsort(-bound, kind="stable")
        turn = np.argsort(order)[stratum[runs]]
        score, done, width, least = np.zeros(len(ids), np.int64), 0, 4, 1
        while done < len(strata) and bound[order[done]] >= least:
            now = (turn >= done) & (turn < done + width)
            each, sizes = gather(docs, first, size, runs[now])
            np.add.at(score, each, np.repeat(value[now], sizes))
            done, width = done + width, width * 2
            if len(ids) > top:
                least = max(1, int(np.partition(score, -top)[-top]))
        best = np.flatnonzero(score >= least)
        best = best[np.lexsort((ids[best], -score[best]))][:top]
        found.append(pd.DataFrame({"item": item, "doc": ids[best], "score": score[best]}))
    return pd.concat(found)


def search(
    index: DataFrame, items: DataFrame, n_docs: int, top: int = 10, block: int = 256,
    id_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``index`` for each item, best first.

    Only documents that share a term with the item are returned; equal scores are ranked by
    document id, a null id first.  Items are told apart by id and text, and exact repeats count
    once; an item without terms, or null, finds nothing.  Repeated documents are ranked each on its
    own.  About ``block`` items are searched at a time.
    """
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = items.select(F.xxhash64(id_col, text_col).alias("item"), F.col(id_col).alias("item_id"), lower.alias("text")).distinct()
    blocks = max(1, -(-asked.count() // block))
    terms = stored(
        asked.select("item", F.explode(F.split("text", BETWEEN_TERMS)).alias("term"))
        .where("term <> ''").groupBy("item", "term").agg(F.count("term").alias("n")),
        "terms",
    )
    held = index.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    wanted = (
        terms.join(held, "term")
        .groupBy(F.pmod("item", F.lit(blocks)).alias("block"), "term")
        .agg(F.collect_list(F.struct("item", "n")).alias("uses"), F.first(weight).alias("weight"))
    )
    whole = wanted.select("block").distinct().select(
        "block", F.lit("").alias("term"), F.lit(None).cast(wanted.schema["uses"].dataType).alias("uses"), F.lit(0).cast("bigint").alias("weight")
    )
    best = (
        index.join(stored(wanted.unionByName(whole), "wanted"), "term")
        .groupBy("part", "block")
        .applyInPandas(lambda rows: _best(rows, top), "item bigint, doc bigint, score bigint")
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(asked.select("item", "item_id"), "item")
        .select("item_id", "rank", F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "score")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = documents(spark, tables_dir)
    n_docs, n_terms = term_statistics(docs)
    index = stored(build_index(docs, n_docs, n_terms), "index")
    return search(index, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"), n_docs)


#: The same ranking by scoring every document that shares a term with an item.
BENCHMARK_MATCHES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (
    SELECT doc_id, count(*) AS n FROM tokens GROUP BY doc_id
), totals AS (
    SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths
), norms AS (
    SELECT doc_id, 25 + (75 * n * n_docs) // n_terms AS m FROM lengths, totals
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM tokens GROUP BY doc_id, term
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
