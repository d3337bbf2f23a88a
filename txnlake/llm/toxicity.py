"""Toxic passages: maximum-scoring segments over the log-odds of a text's words.

Every word, and every stem of it, has an estimated rate of occurring in toxic
texts: a Dirichlet-smoothed share whose prior is the rate of the next shorter stem,
so that an unseen word is judged by its beginning.  The log-odds of that rate, less
a constant that makes ordinary text lose, are the word's score.  A linear scan finds
all maximal runs of words whose scores add up highest.  How high a run gets by
chance follows an extreme-value law in the text's length; what exceeds it, summed
over the runs, is calibrated to a probability on labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.quality import Calibration, labelled_sample, training_labels
from txnlake.llm.texts import documents, hash_part, hash_words, map_texts, stored

#: Bytes of the stems, from the shortest on; None is the whole word.
STEMS = (4, 6, 8, None)
#: Bins in which word scores are counted.
_EDGES = np.linspace(-10, 10, 201)
_CENTRES = (_EDGES[1:] + _EDGES[:-1]) / 2


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, (first, end, sum), of ``scores`` in one pass.

    These are the disjoint runs found by taking the highest-scoring run, then the
    highest in what is left on either side, and so on while sums are positive.
    Each candidate is kept with the sums of everything before its start and up to
    its end; a new one is merged with earlier ones as long as that raises the sum.
    Every candidate also remembers the nearest earlier one that starts lower, so that none is passed twice.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    open_: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0):
        first, end, left, right = int(i), int(i) + 1, float(totals[i]), float(totals[i + 1])
        j = len(open_) - 1
        while True:
            while j >= 0 and open_[j][2] >= left:
                j = open_[j][4]
            if j < 0 or open_[j][3] >= right:
                break
            first, _, left, _, lower = open_[j]
            del open_[j:]
            j = lower
        open_.append((first, end, left, right, j))
    return [(a, b, right - left) for a, b, left, right, _ in open_]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores by stem, the law of chance scores, and the calibration of their excess."""

    keys: tuple[np.ndarray, ...]  # sorted hashes of the stems, by length of stem
    values: tuple[np.ndarray, ...]
    unseen: float
    rate: float  # of the exponential tail of chance scores
    scale: float
    calibration: Calibration

    def split_scores(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and hashes of the words of each text; the longest known stem of a word decides."""
        scores, hashes, counts = self.unseen, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for stem, keys, values in zip(STEMS, self.keys, self.values):
            hashes, counts = hash_words(texts, stem)
            scores = _lookup(keys, values, hashes, scores)
        ends = np.cumsum(counts)[:-1]
        return list(zip(np.split(scores, ends), np.split(hashes, ends))) if len(counts) else []

    def runs(self, scores: np.ndarray, hashes: np.ndarray, least: float = 0.0) -> list[tuple[int, int, float]]:
        """The maximal segments of a text whose sum is above ``least``.

        Saying a word again in the same passage is no further evidence: there, only its first use
        can score above an unseen word.  In another passage it counts again.
        """
        found = []
        for a, b, total in segments(scores):
            if total > least and b - a > 1:
                high = np.flatnonzero(scores[a:b] > self.unseen) + a
                again = np.delete(high, np.unique(hashes[high], return_index=True)[1])
                total -= float(np.sum(scores[again] - self.unseen))
            if total > least:
                found.append((a, b, total))
        return found

    def passages(self, texts: pa.Array) -> list[list[tuple[int, int, float]]]:
        """Per text, (first word, end, excess) of every run that scores above chance for the text's length."""
        found = []
        for scores, hashes in self.split_scores(texts):
            chance = math.log(max(self.scale * len(scores), 1.0))
            found.append([(a, b, self.rate * s - chance) for a, b, s in self.runs(scores, hashes, chance / self.rate)])
        return found

    def excess(self, texts: pa.Array) -> np.ndarray:
        return np.array([_aggregate(runs) for runs in self.passages(texts)], float)


def _aggregate(runs: list[tuple[int, int, float]]) -> float:
    return math.log1p(sum(s for _, _, s in runs))


def _chance_law(texts: pd.DataFrame) -> tuple[float, float]:
    """Rate and scale of the extreme-value law of the highest run in ordinary texts.

    The rate is the positive root of E[exp(rate * score)] = 1 over their words; the
    scale makes half of the texts' highest runs exceed what the law expects of them.
    """
    words = np.sum(np.stack(texts["bins"].to_numpy()), axis=0) if len(texts) else np.zeros(len(_CENTRES))
    if not words[_CENTRES > 0].any():
        return 1.0, 1.0

    def grown(rate: float) -> float:
        return float(np.sum(words * np.exp(rate * _CENTRES)) / words.sum()) - 1

    low, high = 0.0, 0.01
    while grown(high) < 0:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if grown(middle) < 0 else (low, middle)
    some = texts[texts["words"] > 0]
    return high, float(np.median(math.log(2) * np.exp(high * some["top"]) / some["words"]))


def _counts_by_stem(texts: DataFrame) -> DataFrame:
    """(level, hash, parent, n, bad): texts with a stem, toxic ones among them, and the next shorter stem.

    ``texts`` has its 0/1 label in the column ``label``.
    """

    def work(labels: pa.Array, rows: pa.Array) -> Iterator[pa.RecordBatch]:
        y = labels.to_numpy(zero_copy_only=False).astype(np.int64)
        parents = None
        for level, stem in enumerate(STEMS):
            hashes, counts = hash_words(rows, stem)
            keys, first, at = np.unique(hashes, return_index=True, return_inverse=True)
            # Each text counts once for a stem.
            pairs = np.unique(at * len(y) + np.repeat(np.arange(len(y)), counts))
            own, text = pairs // len(y), pairs % len(y)
            above = keys if parents is None else parents[first]
            parents = hashes
            columns = [
                np.full(len(keys), level, np.int32), keys.view(np.int64), above.view(np.int64),
                np.bincount(own, minlength=len(keys)), np.bincount(own, y[text], len(keys)).astype(np.int64),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["level", "hash", "parent", "n", "bad"])

    schema = "level int, hash bigint, parent bigint, n bigint, bad bigint"
    return map_texts(texts, work, schema, "label", rows=2048).groupBy("level", "hash").agg(
        F.min("parent").alias("parent"), F.sum("n").alias("n"), F.sum("bad").alias("bad")
    )


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    """Values of ``wanted`` among sorted ``keys``, or ``other``."""
    if not len(keys):
        return np.full(len(wanted), other, float)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_docs: int = 20_000, min_texts: int = 3,
    prior: float = 4.0, loss: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """Fit word scores, chance law and calibration on at most ``max_docs`` labelled texts.

    Stems in fewer than ``min_texts`` of them are judged by their shorter stem, and
    ``prior`` is the weight, in texts, of what the shorter stem says.  ``loss`` is
    taken from every word's log-odds.  A quarter of the texts serves for the chance
    law and the calibration alone.
    """
    sample = labelled_sample(labels, label, max_docs, id_col).withColumn(
        "fitted", F.pmod(F.xxhash64(F.lit("calibration"), id_col), F.lit(4)) == 0
    )
    texts = stored(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col), "labelled")
    counted = _counts_by_stem(texts.where(~F.col("fitted"))).where(F.col("n") >= min_texts).toPandas()
    n, bad = sample.where(~F.col("fitted")).agg(F.count("label"), F.sum("label")).first()
    base = ((bad or 0) + 0.5) / (n + 1)
    keys: list[np.ndarray] = []
    rates: list[np.ndarray] = []
    for level in range(len(STEMS)):
        part = counted[counted["level"] == level]
        own, parent = (part[c].to_numpy(np.int64).view(np.uint64) for c in ("hash", "parent"))
        expected = _lookup(keys[-1], rates[-1], parent, base) if keys else np.full(len(own), base)
        rate = (part["bad"].to_numpy(float) + prior * expected) / (part["n"].to_numpy(float) + prior)
        order = np.argsort(own)
        keys.append(own[order])
        rates.append(rate[order])
    odds = math.log(base / (1 - base)) + loss
    scores = tuple(np.log(r / (1 - r)) - odds for r in rates)
    model = ToxicityModel(tuple(keys), scores, -loss, 1.0, 1.0, Calibration((0.0,), 0.0))
    seen = texts.where(F.col("fitted"))

    def measure(labels_: pa.Array, rows: pa.Array) -> Iterator[pa.RecordBatch]:
        tops, bins, counts = [], [], []
        for part, words in model.split_scores(rows):
            tops.append(max((s for _, _, s in model.runs(part, words)), default=0.0))
            bins.append(np.histogram(np.clip(part, _EDGES[0], _EDGES[-1]), _EDGES)[0].tolist())
            counts.append(len(part))
        yield pa.RecordBatch.from_arrays(
            [labels_, pa.array(counts, pa.int64()), pa.array(tops, pa.float64()), pa.array(bins, pa.list_(pa.int64()))],
            ["label", "words", "top", "bins"],
        )

    clean = seen.where(F.col("label") == 0)
    law = _chance_law(
        map_texts(clean, measure, "label bigint, words bigint, top double, bins array<bigint>", "label").toPandas()
    )
    model = replace(model, rate=law[0], scale=law[1])
    known = _excess(seen, model, "label").toPandas()
    return replace(model, calibration=Calibration.fit(known["excess"].to_numpy(), known["id"].to_numpy()))


def _excess(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str = "text") -> DataFrame:
    def work(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([ids, pa.array(model.excess(texts))], ["id", "excess"])

    return map_texts(docs, work, "id bigint, excess double", id_col, text_col)


def toxic_passages(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, score, passages) for every row of ``docs``.

    ``score`` is the probability, 0 to 1, that the text is toxic; ``passages`` are
    the runs of words, (first, end, excess), that score above chance.  A null text
    counts as empty, has no passages and gets the score of a text without any.
    Repeated rows and null ids are kept.
    """

    def work(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        found = model.passages(texts)
        scores = model.calibration(np.array([_aggregate(runs) for runs in found]))
        spans = [[{"first": a, "end": b, "excess": s} for a, b, s in runs] for runs in found]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("excess", pa.float64())]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(scores), pa.array(spans, kind)], ["id", "score", "passages"])

    schema = "id bigint, score double, passages array<struct<first: bigint, end: bigint, excess: double>>"
    return map_texts(docs, work, schema, id_col, text_col)


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from ``threshold`` on."""
    docs = documents(spark, tables_dir)
    model = train_toxicity(docs, training_labels(spark, tables_dir))
    return toxic_passages(docs, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(hash_part("id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
