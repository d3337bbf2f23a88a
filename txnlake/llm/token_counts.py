"""Token counts of texts of any length, by overlapping chunks that are spliced where they agree.

Long texts are encoded in chunks that overlap.  Where a blank follows another
character, a byte-level BPE tokenizer always begins a new word, whatever stands
before it, and from there on it depends on the text to the right only.  If both
chunks have a token start at such a place, their tokens agree from there, so the
first chunk is used up to it and the next one from it.  An overlap without such a
place is widened until it has one or the text ends.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import documents, map_texts, tokenizer_file

#: How a byte-level BPE tokenizer cuts a text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: The blanks of Unicode; some regex engines count four control characters too.
SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
#: Runs of blanks so long that matching them as a word would exhaust a regex engine.
_LONG_BLANKS = re.compile(f"[{SPACE}]{{10000,}}")


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in a vocabulary file: printable ones for themselves, the rest from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in the tokenizers JSON format; its merges must follow the ids."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in k): i for k, i in spec["model"]["vocab"].items() if k not in special}
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special
        )
        # Everything given to it is one word.
        self._one_word = tiktoken.Encoding("word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self._special = set(special)
        self._guard = max([1, *(len(s.encode()) for s in special)])
        self._lengths = np.zeros(self._encoding.n_vocab, np.int64)
        for token, i in ranks.items():
            self._lengths[i] = len(token)
        for token, i in special.items():
            self._lengths[i] = len(token.encode())

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            # The last blank before a word belongs to what follows.
            end = run.end() - (run.end() < len(text) and not text.startswith(tuple(self._special), run.end()))
            ids += self._words(text[at : run.start()]) + self._one_word.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self._words(text[at:])

    def _words(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special=self._special, disallowed_special=())

    def _starts(self, text: str) -> np.ndarray:
        """Byte offsets at which the tokens of ``text`` start."""
        ids = np.array(self.encode(text), np.int64)
        return np.cumsum(self._lengths[ids]) - self._lengths[ids]

    def count(self, text: str, chunk: int, overlap: int) -> int:
        """Number of tokens of ``text``, never encoding much more than ``chunk`` characters at once."""
        total, begin, end, used, wide = 0, 0, chunk + overlap, 0, overlap
        if len(text) <= end:
            return len(self.encode(text))
        starts = self._starts(text[:end])
        while end < len(text):
            following = end - wide
            shared = text[following:end]
            ahead = self._starts(text[following : end + chunk])
            shift = len(text[begin:following].encode())
            place = self._splice(shared, np.intersect1d(starts - shift, ahead, assume_unique=True), used - shift)
            if place is None:  # take in more of what follows, and look again
                end, wide = end + wide, wide * 2
                starts = self._starts(text[begin:end])
                continue
            total += int(np.sum((starts >= used) & (starts < place + shift)))
            begin, end, used, wide, starts = following, end + chunk, place, overlap, ahead
        return total + int(np.sum(starts >= used))

    def _splice(self, shared: str, common: np.ndarray, least: int) -> int | None:
        """The last common token start in ``shared`` at which a word certainly begins."""
        data = np.frombuffer(shared.encode(), np.uint8)
        blank = (data == 32) | (data == 10)
        sure = np.flatnonzero(blank[1:] & ~np.isin(data[:-1], BLANK_ENDS)) + 1
        # A special token may be cut off at either end of what both chunks share.
        sure = sure[(sure >= self._guard) & (sure < len(data) - self._guard - 1) & (sure >= least)]
        found = np.intersect1d(sure, common, assume_unique=True)
        return int(found[-1]) if len(found) else None


#: Bytes with which any blank character ends in UTF-8.
BLANK_ENDS = np.unique(np.array([c.encode()[-1] for c in SPACE], np.uint8))


def count_tokens(
    docs: DataFrame, vocabulary_file: str, chunk: int = 32_768, overlap: int = 512,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``, over whole texts.

    A null text counts as empty: no bytes, no tokens.  Special tokens written out
    in a text count as one token each.  A text without any place at which chunks can be
    spliced is encoded in one piece.  Repeated rows and null ids are kept.
    """
    loaded: list[ByteTokenizer] = []

    def work(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        if not loaded:
            loaded.append(ByteTokenizer(vocabulary_file))
        counts = [loaded[0].count(t, chunk, overlap) for t in texts.to_pylist()]
        sizes = pc.binary_length(texts).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return map_texts(docs, work, "id bigint, n_bytes bigint, n_tokens bigint", id_col, text_col)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of ``limit`` tokens."""
    counted = count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
