"""Hard negatives for training on embeddings: rows of another label that are nearly as similar as a positive.

Anchors are compared with all rows in blocks of vectors, one block of anchors with one block of
rows at a time.  A block hands on only its best rows for each anchor: first those of the anchor's
own label, of which the best become its positives; then, with the positives' scores known, the
best of other labels within the range that each positive allows.  What is left is shuffled and
sorted by anchor, falling score and id, so that a reader meets every positive before its negatives:
it opens a window at each positive, fills the open windows with the negatives that follow, and
remembers nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.texts import stored

_PAIRS = "anchor_id bigint, score bigint, negative boolean, id bigint"
_MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
#: Stands for a positive that an anchor lacks: no whole number lies in its range.
_NO_SCORE = -1


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit in 64 bits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(at: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Of the places ``at``, those of the ``n`` highest scores, equal ones by id."""
    if len(at) > n:
        own = scores[at]
        at = at[own >= np.partition(own, -n)[-n]]
    return at[np.lexsort((ids[at], -scores[at]))[:n]]


def _in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` packed into rows of three arrays with at most ``size`` ids, their labels, and their vectors end to end."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            arrays = (whole.column("id"), whole.column("label"), whole.column("vector").flatten())
            lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays]
            return pa.RecordBatch.from_arrays(lists, ["ids", "labels", "vectors"])

        for batch in batches:
            while batch.num_rows:
                room = size - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(min(room, batch.num_rows))
                if sum(b.num_rows for b in held) == size:
                    yield packed()
                    held.clear()
        if held:
            yield packed()

    packed_rows = rows.select("id", "label", "vector")
    return packed_rows.mapInArrow(pack, "ids array<bigint>, labels array<bigint>, vectors array<double>")


def _anchor_blocks(anchors: DataFrame, count: int) -> DataFrame:
    """``anchors`` in ``count`` blocks by a hash of their ids, packed in arrays as rows are, with their positives' scores."""
    row = F.struct("id", "label", "vector", "scores")
    blocks = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")).agg(F.collect_list(row).alias("rows"))
    return blocks.select(
        "block", F.col("rows.id").alias("anchor_ids"), F.col("rows.label").alias("anchor_labels"),
        F.flatten("rows.vector").alias("anchor_vectors"), F.flatten("rows.scores").alias("anchor_scores"),
    )


def _compared(
    blocks: DataFrame, anchors: DataFrame, count: int, choose: Callable[..., np.ndarray], negative: bool
) -> DataFrame:
    """Pairs of an anchor and a row: for each anchor those that ``choose`` takes from each block of rows.

    ``choose`` gets the anchor's id, the scores of its positives, its scores against the rows, their
    ids, and whether each has the anchor's label; it returns the places of the rows to keep.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].values.to_numpy() for c in batch.schema.names if c != "block"}
                ids, labels, vectors = row["ids"], row["labels"], row["vectors"].reshape(len(row["ids"]), -1)
                own, known = row["anchor_ids"], row["anchor_scores"].reshape(len(row["anchor_ids"]), -1)
                anchor_vectors = row["anchor_vectors"].reshape(len(own), -1)
                for at in range(0, len(own), 256):  # bounds the table of scores
                    out = []
                    for k, scores in enumerate(_products(anchor_vectors[at : at + 256], vectors), at):
                        chosen = choose(own[k], known[k], scores, ids, labels == row["anchor_labels"][k])
                        out.append((np.full(len(chosen), own[k]), scores[chosen], ids[chosen]))
                    anchor, score, other = (np.concatenate(c) for c in zip(*out))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(score), pa.array(np.full(len(other), negative)), pa.array(other)],
                        ["anchor_id", "score", "negative", "id"],
                    )

    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    return blocks.withColumn("block", every).join(_anchor_blocks(anchors, count), "block").mapInArrow(work, _PAIRS)


def _by_anchor(pairs: DataFrame) -> DataFrame:
    """``pairs`` dealt out by anchor and sorted by falling score; of equal scores positives come first, then by id."""
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", block: int = 32_768, anchor_block: int = 8192,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``rows``.

    A score is the inner product of two vectors whose components are multiplied by 256 and rounded
    down.  An anchor's positives are the ``positives`` other rows of its label with the highest
    scores; each gets the ``negatives`` rows of other labels with the highest scores from ``low`` to
    ``high`` percent of its own.  Equal scores are ranked by id.  Rows without id, label or vector,
    or with a null or non-finite component, take no part.  Rows that share an id count as one, that
    with the smallest label, then vector.  All vectors must have the same length.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(256 * x).cast("double"))
    row = F.struct(F.col(label_col).cast("bigint").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    known = stored(
        rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
        .groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"),
        "rows",
    )
    blocks = stored(_in_blocks(known, block), "blocks")
    anchors = known.where("is_anchor").drop("is_anchor")
    count = max(1, -(-anchors.count() // anchor_block))
    missing = F.array_repeat(F.lit(_NO_SCORE).cast("bigint"), positives)

    def alike(anchor: int, _: np.ndarray, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> np.ndarray:
        return _first(np.flatnonzero(same & (ids != anchor)), scores, ids, positives)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, 0
        for batch in batches:
            kept = []
            for own in batch.column("anchor_id").to_pylist():
                anchor, seen = own, seen + 1 if own == anchor else 1
                kept.append(seen <= positives)
            yield batch.filter(pa.array(kept, pa.bool_()))

    found = _compared(blocks, anchors.withColumn("scores", missing), count, alike, negative=False)
    found = stored(_by_anchor(found).mapInArrow(best, _PAIRS), "positives")

    def near(_: int, known_scores: np.ndarray, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(~same & (100 * scores >= low * known_scores.min()) & (100 * scores <= high * known_scores.max()))
        hundredfold = 100 * scores[others]
        windows = [others[(low * s <= hundredfold) & (hundredfold <= high * s)] for s in np.unique(known_scores)]
        return np.unique(np.concatenate([_first(w, scores, ids, negatives) for w in windows]))

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for own, score, negative, other in zip(*(c.to_pylist() for c in batch.columns)):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, top, filled = window
                    if filled < negatives and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        out.append((anchor, positive, filled + 1, other, top, score))
            if out:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = [field.split()[0] for field in _MINED.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    scores = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores"))
    filled = F.slice(F.concat("scores", missing), 1, positives)
    candidates = _compared(blocks, anchors.join(scores, "id").withColumn("scores", filled), count, near, negative=True)
    return _by_anchor(found.unionByName(candidates)).mapInArrow(mined, _MINED)
