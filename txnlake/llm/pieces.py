"""SentencePiece encoding and decoding through a table of distinct chunks.

When no piece of a model spans the place where a word ends and the next blank
begins, a text's encoding is the encodings of its chunks (blanks plus the word
behind them) one after another.  Words repeat a lot, so each task segments every
distinct chunk once, keeps the ids in a table, and joins them back by position.
Texts never leave their partition: there is no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import documents, map_texts, tokenizer_file

_CHUNK = re.compile(" +[^ ]+| +$")
_MARK = "▁"
_SCHEMA = "id bigint, ids array<int>, decoded string"


class ChunkTable:
    """Ids and decoded text of every distinct chunk seen; it starts anew once the chunks exceed ``max_chars``.

    A text without blanks is a single chunk, so the bound is on characters, not on chunks.
    """

    def __init__(self, model_file: str, max_chars: int = 2_000_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.max_chars = max_chars
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.separable = (
            not any(re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces)
            # Blanks are kept, one is put in front, and characters stay as they are.
            and self.model.normalize(" ﬁ  ½ ") == f"{_MARK * 2}ﬁ{_MARK * 2}½{_MARK}"
        )
        self._lead = self.model.encode("a")
        self._clear()

    def _clear(self) -> None:
        self.at: dict[str, int] = {}
        self.chars = 0
        self.decoded: list[str] = []
        self.ids: list[list[int]] = []

    def _add(self, chunks: list[str]) -> None:
        # A chunk of blanks only can't be told from an empty text on its own, so it is cut from behind a word.
        words = self.model.encode([c[1:] if c.strip(" ") else "a" + c for c in chunks], num_threads=1)
        ids = [w if c.strip(" ") else w[len(self._lead) :] for c, w in zip(chunks, words)]
        decoded = self.model.decode([self._lead + x for x in ids], num_threads=1)
        for chunk, own, text in zip(chunks, ids, decoded):
            self.at[chunk] = len(self.ids)
            self.chars += len(chunk)
            self.ids.append(own)
            self.decoded.append(text[1:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Ids of all texts in one array, the number of ids of each, and the decoded texts."""
        if not self.separable:
            each = self.model.encode(texts, num_threads=1)
            flat = np.fromiter((i for ids in each for i in ids), np.int32)
            return flat, np.array([len(x) for x in each], np.int64), self.model.decode(each, num_threads=1)
        if self.chars > self.max_chars:
            self._clear()
        # The marker character itself is read as a blank.
        cut = [_CHUNK.findall(" " + t.replace(_MARK, " ")) if t else [] for t in texts]
        if new := list({c for chunks in cut for c in chunks} - self.at.keys()):
            self._add(new)
        rows = [list(map(self.at.__getitem__, chunks)) for chunks in cut]
        decoded = ["".join(map(self.decoded.__getitem__, r))[1:] for r in rows]
        ids = [i for r in rows for k in r for i in self.ids[k]]
        counts = [sum(len(self.ids[k]) for k in r) for r in rows]
        return np.array(ids, np.int32), np.array(counts, np.int64), decoded


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) for every row of ``docs``: the ids of its text and what they decode to.

    A null text counts as empty and has no ids.  Rows keep their number: repeated
    rows and null ids come out as often as they came in.  Other columns play no part.
    """
    tables: list[ChunkTable] = []  # filled in each task, and kept for its later batches

    def work(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        if not tables:
            tables.append(ChunkTable(model_file))
        flat, counts, decoded = tables[0].encode(texts.to_pylist())
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(ends, pa.array(flat)), pa.array(decoded, pa.string())],
            ["id", "ids", "decoded"],
        )

    return map_texts(docs, work, _SCHEMA, id_col, text_col, rows=64)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of the ids and the decoded text.

    Two runs, or two tokenizer versions, agree exactly where the digests agree.
    """
    return digests(encode_texts(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model")))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
