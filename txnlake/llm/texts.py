"""Reading text columns and cutting texts into hashed words, shared by the text jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import new_run_dir

#: Blanks that separate words: space and the control characters tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes hashed at a time, which bounds the memory of one task whatever a text's length.
PIECE_BYTES = 1 << 20

_SEED = np.random.Generator(np.random.PCG64(20250101))
_BYTE_CODE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(BLANKS)] = False
_BYTE_CODE[~_IS_WORD] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(int(_BASE), PIECE_BYTES + 1)
_INVERSE = _powers(pow(int(_BASE), -1, 2**64), PIECE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _long_word(data: np.ndarray) -> np.uint64:
    """Hash of one word longer than a piece, by the same polynomial."""
    total, scale = np.uint64(0), np.uint64(1)
    with np.errstate(over="ignore"):
        for at in range(0, len(data), PIECE_BYTES):
            part = _BYTE_CODE[data[at : at + PIECE_BYTES]]
            total = total + scale * np.sum(part * _POWER[: len(part)], dtype=np.uint64)
            scale = scale * _POWER[-1]
    return total


def hash_words(texts: pa.Array, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and how many words each text has.

    A word is a run of anything but blanks; A-Z count as a-z.  Nulls have no words.
    With ``stem``, only so many first bytes of each word count.
    """
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    _, offsets, values = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    hashes, firsts = [], []
    at, stop = int(ends[0]), int(ends[-1])
    while at < stop:
        end = min(stop, at + PIECE_BYTES)
        piece = data[at:end]
        inner = ends[np.searchsorted(ends, at) : np.searchsorted(ends, end)] - at
        if end < stop:  # cut where a word or a text ends
            last = np.flatnonzero(~_IS_WORD[piece])
            cut = max(int(last[-1]) + 1 if len(last) else 0, int(inner[-1]) if len(inner) else 0)
            if not cut:  # one word fills the piece
                text_end = int(ends[np.searchsorted(ends, at, "right")])
                cut = PIECE_BYTES
                while at + cut < text_end and _IS_WORD[data[at + cut]]:
                    step = _IS_WORD[data[at + cut : min(text_end, at + cut + PIECE_BYTES)]]
                    cut += len(step) if step.all() else int(np.argmin(step))
                hashes.append(np.array([_long_word(data[at : at + (stem or cut)])]))
                firsts.append(np.array([at]))
                at += cut
                continue
            end, piece = at + cut, piece[:cut]
            inner = inner[inner < cut]
        word = _IS_WORD[piece]
        start = word.copy()
        start[1:] &= ~word[:-1]
        start[inner] = word[inner]
        begins = np.flatnonzero(start)
        if len(begins):
            with np.errstate(over="ignore"):
                if stem:
                    total, inside = np.zeros(len(begins), np.uint64), np.ones(len(begins), bool)
                    for k in range(stem):
                        place = np.minimum(begins + k, len(piece) - 1)
                        inside &= (begins + k < len(piece)) & word[place] & (start[place] == (k == 0))
                        total += np.where(inside, _BYTE_CODE[piece[place]] * _POWER[k], np.uint64(0))
                    hashes.append(total)
                else:
                    # Blanks have code 0, so a word's sum runs to the next word's start.
                    codes = _BYTE_CODE[piece] * _POWER[: len(piece)]
                    hashes.append(np.add.reduceat(codes, begins) * _INVERSE[begins])
            firsts.append(begins + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    firsts = np.concatenate(firsts)
    with np.errstate(over="ignore"):
        return mix(np.concatenate(hashes)), np.diff(np.searchsorted(firsts, ends))


def map_texts(
    docs: DataFrame, work: Callable[[pa.Array, pa.Array], Iterator[pa.RecordBatch]], schema: str,
    id_col: str = "doc_id", text_col: str = "text", rows: int = 256, max_bytes: int = 8 << 20,
) -> DataFrame:
    """Run ``work(ids, texts)`` over slices of ``docs``; a null text is empty.

    A slice has at most ``rows`` rows, and ends with the row that fills ``max_bytes`` of text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < batch.num_rows:
                full = np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes) + 1
                part = batch.slice(at, min(rows, int(full) - at))
                yield from work(part.column(0), part.column(1))
                at += part.num_rows

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        run, schema
    )


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back, so that it is computed once."""
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def hash_part(col: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a key written as text; it splits rows into repeatable folds."""
    return F.crc32(F.col(col).cast("string").cast("binary")) % modulus


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
