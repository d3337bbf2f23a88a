"""Text quality by compression: which of two dictionaries, good or bad text, makes a text smaller.

A Zstandard dictionary is built from pieces of labelled good text and another from
bad text.  Every text is compressed with both, piece by piece so that its own
repeats don't drown the dictionaries, and the difference of the sizes over the
text's length is turned into a probability by logistic calibration on labelled
texts that the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import documents, hash_part, map_texts, stored

PIECE = 1024
#: Bytes of every compressed piece that hold no content.
_FRAME = 8


@dataclass(frozen=True)
class Calibration:
    """Probability of the positive class as a logistic function of one or more measures."""

    weights: tuple[float, ...]
    offset: float

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 50) -> Calibration:
        """Newton's method on the ridge-regularised log-likelihood; without both classes, their share."""
        x = np.asarray(x, float)
        x = x[:, None] if x.ndim == 1 else x
        if not len(y) or y.min() == y.max():
            share = (y.sum() + 0.5) / (len(y) + 1)
            return Calibration((0.0,) * x.shape[1], math.log(share / (1 - share)))
        scale = np.where(np.std(x, 0) > 0, np.std(x, 0), 1.0)
        rows = np.column_stack([x / scale, np.ones(len(y))])
        w = np.zeros(rows.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            hessian = (rows * (p * (1 - p) / len(y))[:, None]).T @ rows + ridge * np.eye(len(w))
            step = np.linalg.solve(hessian, rows.T @ (y - p) / len(y) - ridge * w)
            w = w + np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-9:
                break
        return Calibration(tuple((w[:-1] / scale).tolist()), float(w[-1]))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        rows = np.asarray(x, float).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-np.clip(rows @ np.array(self.weights) + self.offset, -50, 50)))


def labelled_sample(labels: DataFrame, label: str, max_docs: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``max_docs`` labelled keys, (id, label), chosen by a hash of the id; small enough to broadcast.

    A key that is labelled both ways counts as its lower label.
    """
    each = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).groupBy(id_col)
    return each.agg(F.min(label).alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(max_docs)


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes and the calibration of their size difference."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration

    def measures(self, texts: list[str]) -> np.ndarray:
        """Two numbers per text: the bytes that the good dictionary saves over the bad one, per byte
        of text, and the logarithm of the compressed share, which is low where a text repeats itself:
        both dictionaries do equally well there, so their difference says nothing."""
        import zstandard

        bad, good = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            for d in self.dictionaries
        )
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            cut = _pieces(text)
            sizes = [sum(len(c.compress(p)) - _FRAME for p in cut) for c in (bad, good)]
            length = sum(map(len, cut)) + 50
            out[i] = (sizes[0] - sizes[1]) / length, math.log((max(min(sizes), 0) + 25) / length)
        return out


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary, or the pieces themselves where they are too few to train one."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, pieces, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_docs: int = 20_000, max_pieces: int = 8_000,
    dictionary_bytes: int = 112_640, id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Fit dictionaries and calibration on a bounded sample of labelled texts.

    At most ``max_docs`` texts are read, and ``max_pieces`` pieces of
    each class and the measures of a quarter of the texts reach the driver; that
    quarter serves for the calibration alone.
    """
    sample = labelled_sample(labels, label, max_docs, id_col).withColumn(
        "fitted", F.pmod(F.xxhash64(F.lit("calibration"), id_col), F.lit(4)) == 0
    )
    texts = stored(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col), "labelled_texts")

    def cut(ids: pa.Array, rows: pa.Array) -> Iterator[pa.RecordBatch]:
        for i, text in zip(ids.to_pylist(), rows.to_pylist()):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i] * len(p := _pieces(text)), pa.int64()), pa.array(p, pa.binary())], ["label", "piece"]
            )

    pieces = map_texts(texts.where(~F.col("fitted")), cut, "label bigint, piece binary", "label")
    found = {r.label: r["count"] for r in pieces.groupBy("label").count().collect()}

    def dictionary(y: int) -> bytes:
        # Only a few more pieces than wanted are sorted and sent, however many partitions they come from.
        share = math.ceil(1.2 * max_pieces / max(found.get(y, 0), 1) * 1000)
        some = pieces.where((F.col("label") == y) & (F.pmod(F.xxhash64("piece", F.lit("share")), F.lit(1000)) < share))
        return _dictionary([bytes(r.piece) for r in some.orderBy(F.xxhash64("piece"), "piece").limit(max_pieces).collect()], dictionary_bytes)

    model = QualityModel((dictionary(0), dictionary(1)), Calibration((0.0, 0.0), 0.0))

    def work(ids: pa.Array, rows: pa.Array) -> Iterator[pa.RecordBatch]:
        difference, share = model.measures(rows.to_pylist()).T
        yield pa.RecordBatch.from_arrays([ids, pa.array(difference), pa.array(share)], ["label", "difference", "share"])

    seen = map_texts(texts.where("fitted"), work, "label bigint, difference double, share double", "label").toPandas()
    return replace(model, calibration=Calibration.fit(seen[["difference", "share"]], seen["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the probability, 0 to 1, that its text is good.

    A null text counts as empty and gets the calibration's value for no difference.
    Repeated rows and null ids are kept.
    """

    def work(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        scores = model.calibration(model.measures(texts.to_pylist()))
        yield pa.RecordBatch.from_arrays([ids, pa.array(scores)], ["id", "score"])

    return map_texts(docs, work, "id bigint, score double", id_col, text_col)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels to learn from: those of four out of five documents; the fifth is held out."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return labels.where(hash_part("doc_id", 5) != 0)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from ``threshold`` on."""
    docs = documents(spark, tables_dir)
    model = train_quality(docs, training_labels(spark, tables_dir))
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(hash_part("id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
