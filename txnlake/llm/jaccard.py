"""Groups of texts whose sets of word n-grams are alike, by an exact Jaccard join.

Equal sets are one node from the start.  Two sets whose Jaccard similarity reaches a
threshold differ in few elements, so if the range of hashes is cut into more segments
than that, they agree on a whole segment, after which differences stay sparse: nodes
that share one and differ little in the next few segments are candidates, and candidates
reachable from each other form a group.  Within a group, a signature tree
holds at every node the OR of its members' bitmaps and the range of their sizes.  Two
trees are walked together, and a pair of nodes is left as soon as its sizes or common
bits rule out a link, or all its members are linked already.  Groups of any size are
dealt out in blocks: linked blocks are represented by one member each in a next pass,
and what is still apart after that is compared by pairs of blocks.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import documents, hash_words, map_texts, mix, stored
from txnlake.operators.graph import connected_components

#: Members of a block, which one task compares.
BLOCK = 1024
#: Bits of a signature at most, and the level below which sets are compared one by one.
BITS, TILE = 1 << 15, 5
#: Entries of the table that tells candidates from most other sets.
_COARSE = 1 << 20
#: Segments after a shared one in which candidates are compared, and sharers of a segment up to which they are.
AHEAD, CROWD = 8, 1 << 14


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of every ``n`` words in a row; of all words if there are fewer."""
    hashes, counts = hash_words(texts)
    out = []
    for words in np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else []:
        k = min(n, len(words))
        rows = np.full(max(len(words) - k + 1, 0) if k else 0, k, np.uint64)
        with np.errstate(over="ignore"):
            for i in range(k):
                rows = mix(rows + words[i : len(words) - k + 1 + i])
        out.append(np.unique(rows))
    return out


def set_key(rows: np.ndarray) -> int:
    """One signed 64-bit number for a set of hashes."""
    with np.errstate(over="ignore"):
        total = np.sum(mix(rows ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64, keepdims=True)
        return int(mix(total + np.uint64(len(rows))).view(np.int64)[0])


class Segments:
    """Which segments of its hashes a set must share with every set that is ``percent`` alike.

    Sizes fall into classes so that alike sets are in the same or the next class.
    Sets x and y, |x| <= |y|, differ in at most |x|(1-t)/t elements; with some more
    segments than that, they agree in more than ``spare`` of them.  Segments with few
    elements say little, so each set leaves out its ``spare`` smallest: the largest one
    that two sets agree in is among these in neither.

    Going round the segments, more than ``spare`` of those agreed in are followed by at
    most k differences in the next k segments, for every k (the cycle lemma).  Each key
    comes with the parities of the next AHEAD segments' elements, dealt out to 64 bits:
    alike sets share a key whose parities differ in AHEAD bits at most.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(self.bounds[-1] * 100 // percent + 1)

    def keys(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the segments of a set, and the parities that go with them."""
        none = np.zeros(0, np.int64)
        if not len(rows):
            return none, none
        own = bisect.bisect_right(self.bounds, len(rows)) - 1
        mixed, high, found, ahead = mix(rows), rows >> np.uint64(32), [], []
        sums = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(mixed)])
        bits = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(np.uint64(1) << (mixed & np.uint64(63)))])
        for group in (own - 1, own) if own else (own,):
            differ = (self.bounds[group + 1] - 1) * (100 - self.percent) // self.percent
            if not differ:
                continue  # only equal sets are alike
            spare = 1 + differ // 8
            segments = differ + 1 + spare
            ends = np.searchsorted(high * np.uint64(segments) >> np.uint64(32), np.arange(segments + 1, dtype=np.uint64))
            at = np.sort(np.argsort(np.diff(ends), kind="stable")[spare:])
            with np.errstate(over="ignore"):
                place = mix((np.uint64(group) << np.uint64(40)) + at.astype(np.uint64) + np.uint64(1))
                found.append(mix((sums[ends[at + 1]] ^ sums[ends[at]]) + place))
            last = at + 1 + min(AHEAD, segments - 1)
            round_ = bits[ends[np.maximum(last - segments, 0)]]  # past the last segment comes the first
            ahead.append(bits[ends[np.minimum(last, segments)]] ^ bits[ends[at + 1]] ^ round_)
        return (np.concatenate(found).view(np.int64), np.concatenate(ahead).view(np.int64)) if found else (none, none)


def near_sharers(ahead: np.ndarray) -> np.ndarray:
    """For each sharer of a segment, the place of one that it is reachable from by parities at most AHEAD bits apart.

    More than CROWD sharers all count as near.
    """
    first = np.zeros(len(ahead), np.int64)
    if len(ahead) > CROWD:
        return first
    values, places, code = np.unique(ahead, return_index=True, return_inverse=True)
    leader, left = np.arange(len(values)), np.arange(len(values))
    while len(left):
        start, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count(values[left] ^ values[todo.pop()]) <= AHEAD
            leader[left[near]] = start
            todo += left[near].tolist()
            left = left[~near]
    return places[leader][code]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, first) for near sharers of a segment; rows (segment, node, ahead) come sorted by segment."""
    kept = [np.zeros(0, np.int64)] * 3
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            kept = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns)]
        segment, node, ahead = kept
        if not len(segment):
            continue
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1, [len(segment)]])
        # The last segment may go on in the next batch; of a crowd, as many rows as make one are kept for that.
        done = len(cuts) - 1 if batch is None or cuts[-1] - cuts[-2] > CROWD else len(cuts) - 2
        first = np.arange(len(node))
        for i in np.flatnonzero(np.diff(cuts[: done + 1]) > 1):
            first[cuts[i] : cuts[i + 1]] = cuts[i] + near_sharers(ahead[cuts[i] : cuts[i + 1]].view(np.uint64))
        linked = np.flatnonzero(node != node[first])
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[first[linked]])], ["node", "first"])
        kept = [k[cuts[-2] :][: CROWD + 1] for k in kept]


class SignatureTree:
    """Bitmaps, sizes and surplus of sets, combined two by two up to a root.

    Only elements that several of the sets have get a bit.  With more of them than BITS,
    some share one; ``surplus`` then says how many more than bits two sets may have in common.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[code]
        self.exact = place.max(initial=-1) < BITS
        width = min(int(place.max(initial=-1)) // 64 + 1, BITS // 64) or 1
        maps, surplus = np.zeros((len(sets), width), np.uint64), np.zeros(len(sets), np.int64)
        for i, own in enumerate(np.split(place, np.cumsum(sizes)[:-1])):
            own = own[own >= 0]
            bits = np.zeros(width * 64, bool)
            bits[own % BITS] = True
            maps[i] = np.packbits(bits).view(np.uint64)
            surplus[i] = len(own) - np.count_nonzero(bits)
        self.levels = [(maps, sizes, sizes, surplus)]
        while len(maps) > 1:
            pairs = np.arange(0, len(maps), 2)
            _, low, high, over = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, pairs)
            self.levels.append((maps, np.minimum.reduceat(low, pairs), np.maximum.reduceat(high, pairs), np.maximum.reduceat(over, pairs)))

    def possible(self, level: int, a: slice, b: slice, percent: int) -> np.ndarray:
        """Which nodes of ``a`` and ``b`` may have members that are alike; at level 0 of an exact tree, which are."""
        maps, low, high, surplus = self.levels[level]
        common = np.bitwise_count(maps[a, None] & maps[None, b]).sum(-1, dtype=np.int64)
        common += np.minimum(surplus[a, None], surplus[None, b])
        sized = (100 * high[a, None] >= percent * low[None, b]) & (100 * high[None, b] >= percent * low[a, None])
        return sized & ((100 + percent) * common >= percent * (low[a, None] + low[None, b]))


def link(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None) -> np.ndarray:
    """Labels of ``sets`` after linking all that are alike; equal labels mean reachable.

    Sets with equal ``labels`` at the start count as linked.
    """
    labels = np.arange(len(sets)) if labels is None else np.unique(labels, return_inverse=True)[1]
    if len(sets) < 2:
        return labels
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0]) if len(sets[i]) else 0))
    own = labels[order].copy()
    ranked = [sets[i] for i in order]
    tree = SignatureTree(ranked)
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, i, j = todo.pop()
        a, b = (slice(x << level, (x + 1) << level) for x in (i, j))
        if (own[a] == own[a][0]).all() and (own[b] == own[a][0]).all():
            continue
        if level > TILE:
            if i == j or tree.possible(level, slice(i, i + 1), slice(j, j + 1), percent)[0, 0]:
                width = len(tree.levels[level - 1][1])
                below = [(x, y) for x in (2 * i, 2 * i + 1) for y in (2 * j, 2 * j + 1) if x < width and y < width]
                todo += [(level - 1, x, y) for x, y in below if x <= y][::-1]
            continue
        for x, y in np.argwhere(tree.possible(0, a, b, percent)) + (a.start, b.start):
            if x < y and own[x] != own[y]:
                common = 0 if tree.exact else len(np.intersect1d(ranked[x], ranked[y], assume_unique=True))
                if tree.exact or (100 + percent) * common >= percent * (len(ranked[x]) + len(ranked[y])):
                    own[own == own[y]] = own[x]
    out = np.empty(len(sets), np.int64)
    out[order] = own
    return out


def _leaders(nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For every node the smallest one with its label."""
    return pd.Series(nodes).groupby(labels).transform("min").to_numpy()


def _link_blocks(members: DataFrame, percent: int) -> DataFrame:
    """(grp, node, leader) after linking the members of each block; ``members`` has grp, block, node, label, rows."""

    def work(part: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(r, np.int64).view(np.uint64) for r in part["rows"]]
        linked = link(sets, percent, part["label"].to_numpy())
        nodes = part["node"].to_numpy()
        return pd.DataFrame({"grp": part["grp"], "node": nodes, "leader": _leaders(nodes, linked)})

    return members.groupBy("grp", "block").applyInPandas(work, "grp bigint, node bigint, leader bigint")


def _in_blocks(members: DataFrame, salt: int) -> DataFrame:
    """Deal the members of each group out to as many blocks as its size asks for."""
    sizes = members.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    return members.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64(F.lit(salt), "node"), F.col("blocks")))


def _block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """``members`` dealt out anew, by size, to blocks, once for every pair of blocks that may have a link to add."""
    step = F.floor(F.log(F.size("rows")) / math.log(100 / percent)).cast("bigint")
    sized = members.withColumn("size", F.size("rows")).withColumn("step", step)
    shares = sized.groupBy("grp", "step").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("shares"))
    own = F.shiftleft("step", 40) + F.pmod(F.xxhash64("node"), F.col("shares"))
    dealt = stored(sized.join(shares, ["grp", "step"]).withColumn("own", own).drop("step", "shares"), "dealt")
    blocks = stored(
        dealt.groupBy("grp", "own").agg(
            F.min("size").alias("low"), F.max("size").alias("high"), F.min("label").alias("first"), F.max("label").alias("last")
        ),
        "summaries",
    )
    others = blocks.select("grp", *(F.col(c).alias(f"other_{c}") for c in ("own", "low", "high", "first", "last")))
    pairs = blocks.join(others, "grp").where(
        (F.col("own") <= F.col("other_own"))
        & (100 * F.col("high") >= percent * F.col("other_low"))
        & (100 * F.col("other_high") >= percent * F.col("low"))
        & (F.least("first", "other_first") < F.greatest("last", "other_last"))
    )
    ends = pairs.select(
        "grp", F.concat_ws(" ", "own", "other_own").alias("block"), F.explode(F.array_distinct(F.array("own", "other_own"))).alias("own")
    )
    return dealt.join(ends, ["grp", "own"]).select("grp", "block", "node", "label", "rows")


def _linked_nodes(members: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all nodes that are linked to another; ``members`` has grp, node, rows."""
    links: DataFrame | None = None
    part, salt = members.withColumn("label", F.col("node")), 0
    while True:
        dealt = stored(_in_blocks(part, salt), "blocks")
        found = stored(_link_blocks(dealt, percent), "links")
        links = found if links is None else links.unionByName(found)
        large = dealt.where("blocks > 1").select("grp").distinct()
        if large.isEmpty():
            break
        # One member stands for all that its block has linked to it.
        ahead = found.where("node = leader").join(large, "grp", "left_semi").select("node")
        before, part = part, stored(part.join(ahead, "node", "left_semi"), "leaders")
        salt += 1
        if part.count() * 2 > before.join(large, "grp", "left_semi").count():
            break  # few links are left, so another pass would not bring these groups down to a block
    if not salt:
        return links.select("node", F.col("leader").alias("component"))
    components = stored(connected_components(links, "node", "leader").select("node", "component"), "components")
    # Groups of several blocks may still have links between their components.
    spread = stored(
        _in_blocks(members, 0).where("blocks > 1").join(components.withColumnRenamed("component", "label"), "node"), "spread"
    )
    shares = spread.groupBy("grp", "label").agg(F.count(F.lit(1)).alias("n"))
    apart = shares.groupBy("grp").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select("grp")
    if apart.isEmpty():
        return components
    meeting = _block_pairs(spread.join(apart, "grp").select("grp", "node", "label", "rows"), percent)
    more = _link_blocks(meeting, percent).select("node", "leader")
    joined = components.select("node", F.col("component").alias("leader")).unionByName(more)
    return connected_components(joined, "node", "leader").select("node", "component")


def alike_groups(
    docs: DataFrame, n: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked if their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent``/100; ``component_id`` is the smallest id
    reachable by links.  Words are runs of anything but blanks, with A-Z as a-z.  A
    text of fewer words has one shingle, all of them; without words, or null, it has
    none and stands alone.  Repeated rows are kept and linked; rows with a null id are
    kept, but their component counts only the ids of others.
    """
    segments = Segments(percent)

    def keys(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(texts, n)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64())], ["id", "size", "node"]
        )

    def shares(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        sets = {set_key(s): s for s in shingle_sets(texts, n)}  # copies count once here
        found = [segments.keys(s) for s in sets.values()]
        nodes = np.repeat(np.array(list(sets), np.int64), [len(f) for f, _ in found])
        columns = [np.concatenate([f for f, _ in found]), nodes, np.concatenate([a for _, a in found])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "node", "ahead"])

    rows = stored(map_texts(docs, keys, "id bigint, size bigint, node bigint", id_col, text_col), "rows")
    shared = map_texts(docs, shares, "segment bigint, node bigint, ahead bigint", id_col, text_col, rows=1024)
    by_segment = shared.repartition("segment").sortWithinPartitions("segment")
    edges = stored(by_segment.mapInArrow(_candidates, "node bigint, first bigint").distinct(), "candidates")
    groups = stored(connected_components(edges, "node", "first").select("node", F.col("component").alias("grp")), "groups")
    # The candidates' sets are made again where the texts are.  A coarse table of their keys, of a fixed
    # size, spares most other texts the way to the join that decides.
    coarse = np.zeros(_COARSE, bool)
    coarse[groups.select(F.pmod("node", F.lit(_COARSE)).alias("k")).distinct().toPandas()["k"].to_numpy(np.int64)] = True

    def sets_of(_: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        sets = {set_key(s): s for s in shingle_sets(texts, n)}
        near = [k for k in sets if coarse[k % _COARSE]]
        values = pa.array([sets[k].view(np.int64) for k in near], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), values], ["node", "rows"])

    sets = map_texts(docs, sets_of, "node bigint, rows array<bigint>", id_col, text_col, rows=1024)
    sets = sets.join(groups, "node").dropDuplicates(["node"])
    linked = _linked_nodes(stored(sets, "sets"), percent)
    firsts = rows.where("size > 0").groupBy("node").agg(F.min("id").alias("first_id"))
    known = firsts.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = stored(known.join(smallest, "component").select("node", "component_id"), "nodes")
    return rows.join(by_node, "node", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of three-word shingles and the group it belongs to at 90 % similarity."""
    return alike_groups(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
