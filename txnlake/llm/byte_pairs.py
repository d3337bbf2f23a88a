"""Byte-level BPE encoding and decoding by an index of where each pair of tokens occurs.

Texts are cut where a blank follows a word; such chunks repeat a lot and never influence each
other, so every distinct one in a slice of a partition is encoded once.  All their words are
merged together: an index holds, for every pair of neighbouring tokens that the vocabulary can
merge, all positions at which it occurs.  Merges are applied in the order of their rank, each at
all its positions at once, and add the new pairs beside them to the index.  A merge only ever
makes pairs of higher rank, so one pass over the ranks is enough, however long a word is.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import documents, map_texts, tokenizer_file
from txnlake.llm.token_counts import BLANK_ENDS, SPACE, WORDS, byte_letters

#: The pattern with blanks spelled out, as regex engines differ in what they count as blank.
_WORDS = regex.compile(WORDS.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
_ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MAY_END_SPACE = np.isin(np.arange(256), BLANK_ENDS)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values``, one after another, and how long each is."""
    n = sizes[which]
    at = np.arange(int(n.sum())) + np.repeat(starts[which] - (np.cumsum(n) - n), n)
    return values[at], n


def _firsts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class BytePairs:
    """A byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        tokens = {i: bytes(letters[c] for c in k) for k, i in vocab.items() if k.encode() not in self.special}
        tokens |= {i: t for t, i in self.special.items()}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(parts), np.uint8)
        self._sizes = np.array([len(p) for p in parts], np.int64)
        self._firsts = _firsts(self._sizes)
        self._of_byte = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self._left, self._right, self._merged = (
            np.array([vocab[x] for x in side], np.int64) for side in (*zip(*merges), [a + b for a, b in merges])
        )
        made = np.full(len(parts), -1)
        made[self._merged] = np.arange(len(merges))
        if len(np.unique(self._merged)) < len(merges) or (np.maximum(made[self._left], made[self._right]) >= np.arange(len(merges))).any():
            raise ValueError(f"{file}: a merge uses a token that a later merge makes")
        pairs = self._left << 32 | self._right
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def _index(self, occurrences: dict[int, list[int]], at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Add the positions ``at`` of those pairs that can be merged."""
        pairs = left << 32 | right
        place = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        known = self._pairs[place] == pairs
        for rank, i in zip(self._ranks[place[known]].tolist(), at[known].tolist()):
            occurrences[rank].append(i)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each has."""
        data = np.frombuffer(b"\n".join([*words, b""]), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        token = self._of_byte[data]
        token[ends] = -1  # keeps words apart
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        occurrences: dict[int, list[int]] = defaultdict(list)
        inner = np.flatnonzero((token[:-1] >= 0) & (token[1:] >= 0))
        self._index(occurrences, inner, token[inner], token[inner + 1])
        for rank in range(len(self._merged)):
            if rank not in occurrences:
                continue
            left, right, merged = self._left[rank], self._right[rank], self._merged[rank]
            at = np.array(occurrences.pop(rank), np.int64)
            at = at[token[at] == left]
            at = at[token[after[at]] == right]
            if left == right:  # of a run of equal tokens, every other one begins a pair
                at = np.unique(at)
                begins = np.concatenate([[True], after[at[:-1]] != at[1:]]) if len(at) else np.zeros(0, bool)
                run = np.flatnonzero(begins)
                at = at[(np.arange(len(at)) - run[np.cumsum(begins) - 1]) % 2 == 0]
            gone = after[at]
            follows, precedes = after[gone], before[at]
            token[at], token[gone] = merged, -2
            after[at], before[follows] = follows, at
            has = token[follows] >= 0
            self._index(occurrences, at[has], token[at[has]], token[follows[has]])
            has = (precedes >= 0) & (token[precedes] >= 0)
            self._index(occurrences, precedes[has], token[precedes[has]], token[at[has]])
        kept = token >= 0
        return token[kept].astype(np.int32), np.diff(np.cumsum(kept)[ends], prepend=0)

    def _cut(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Starts of the chunks of all texts: of texts, special tokens and what follows them, and blanks after words."""
        start = np.zeros(len(data) + 1, bool)
        start[1:-1] = _ASCII_SPACE[data[1:]] & ~_MAY_END_SPACE[data[:-1]]
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            found = regex.compile(b"|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
            first = 0
            for end in ends[1:].tolist():
                for m in found.finditer(raw, first, end):
                    start[m.start() + 1 : m.end()] = False
                    start[[m.start(), m.end()]] = True
                first = end
        start[ends] = True
        return np.flatnonzero(start[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and how many each has; a null text has none."""
        texts = texts.cast(pa.large_string())
        _, offsets, values = texts.buffers()
        if not len(texts) or values is None:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, ends = np.frombuffer(values, np.uint8)[ends[0] : ends[-1]], ends - ends[0]
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        starts = self._cut(data, ends)
        bounds = pa.py_buffer(np.append(starts, len(data)))
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        words: dict[str, int] = {}
        inside, sizes = [], []
        specials = []
        for i, chunk in enumerate(chunks.dictionary.to_pylist()):
            if chunk in self.special:
                specials.append((i, self.special[chunk]))
                cut = [""]
            else:
                cut = _WORDS.findall(chunk.decode())
            sizes.append(len(cut))
            inside += [words.setdefault(w, len(words)) for w in cut]
        ids, n = self.merge([w.encode() for w in words])
        ids, n = gather(ids, _firsts(n), n, np.array(inside, np.int64))
        sizes = np.array(sizes, np.int64)
        n = np.add.reduceat(n, _firsts(sizes))
        for i, special in specials:
            ids, n[i] = np.insert(ids, n[:i].sum(), special), 1
        codes = chunks.indices.to_numpy().astype(np.int64)
        ids, n = gather(ids, _firsts(n), n, codes)
        total = np.concatenate([[0], np.cumsum(n)])
        return ids, np.diff(total[np.searchsorted(starts, ends)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts`` ids, special tokens included; broken characters become U+FFFD."""
        data, n = gather(self._bytes, self._firsts, self._sizes, ids)
        raw, total = data.tobytes(), np.concatenate([[0], np.cumsum(n)])
        bounds = total[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


def encode_bytes(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) for every row of ``docs``: the token ids of its text and what they decode to.

    Special tokens written out in a text count as one token each; none are added.  A null text
    counts as empty and has no ids.  Repeated rows and null ids are kept; other columns play no part.
    """
    loaded: list[BytePairs] = []  # read once in each task

    def work(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        if not loaded:
            loaded.append(BytePairs(vocabulary_file))
        tokens, counts = loaded[0].encode(texts)
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(ends, pa.array(tokens)), pa.array(loaded[0].decode(tokens, counts), pa.string())],
            ["id", "ids", "decoded"],
        )

    return map_texts(docs, work, "id bigint, ids array<int>, decoded string", id_col, text_col, rows=10_000)


def packed_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_tokens, ids_sha256, decoded) of encoded texts; the ids are hashed as little-endian 32-bit integers."""
    import hashlib

    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        sums = [hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.string()), batch.column("decoded")],
            ["doc_id", "n_tokens", "ids_sha256", "decoded"],
        )


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of the ids and the decoded text."""
    encoded = encode_bytes(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return encoded.mapInArrow(packed_digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded string").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
