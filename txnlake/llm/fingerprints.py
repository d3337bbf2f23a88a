"""Document fingerprints from closed syncmers.

A run of K words is an anchor if, of the runs of S words inside it, the one with the
smallest hash comes first or last.  Whether it does depends on these K words alone, so
two texts that share a passage share its anchors, wherever it stands.  The distinct
anchor hashes of a text are its fingerprint, and the share of them that two texts have
in common is their likeness.  Where the common anchors of two texts stand in both tells
which passages they share: those of one passage are all equally far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import documents, stored
from txnlake.operators.keys import with_row_index

#: Words in an anchor and in the runs compared inside it.
K, S = 4, 2


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """Array of (position, hash) of the closed syncmers of a text, in order.

    Words are runs of anything but blanks; a text of fewer than K words has every
    word as an anchor, and one without words, or null, has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    inner = K - S + 1

    def chosen(runs: Column) -> Column:
        def anchor(i: Column) -> Column:
            first, last = F.get(runs, i), F.get(runs, i + inner - 1)
            between = [F.get(runs, i + j) for j in range(1, inner - 1)]
            closed = F.least(first, last) <= F.least(*between, F.lit(2**63 - 1))
            return F.when(closed, F.struct(i.alias("position"), F.xxhash64(first, last).alias("hash")))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(runs) - inner), anchor), lambda a: a.isNotNull())

    def of_words(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - S), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(S))))
        few = F.transform(h, lambda w, i: F.struct(i.alias("position"), w.alias("hash")))
        return F.when(F.size(h) >= K, _bound(runs, chosen)).otherwise(few)

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def fingerprint(anchors_: Column) -> Column:
    """The distinct anchor hashes in rising order, as 32-bit numbers."""
    return F.sort_array(F.array_distinct(F.transform(anchors_, lambda a: F.shiftright(a["hash"], 32).cast("int"))))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all of two fingerprints, 0 to 1; two empty ones are alike."""
    def share(common: Column) -> Column:
        union = F.size(a) + F.size(b) - common
        return F.when(union == 0, F.lit(1.0)).otherwise(common / union)

    return _bound(F.size(F.array_intersect(a, b)), share)


def as_text(fingerprint_: Column) -> Column:
    """A fingerprint as one string of eight hexadecimal digits per hash."""
    return F.array_join(F.transform(fingerprint_, lambda h: F.lpad(F.hex(h.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def shared_passages(
    sought: DataFrame, docs: DataFrame, min_anchors: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(sought_id, id, sought_from, sought_to, from, to, n_anchors): passages of ``docs`` that are also in ``sought``.

    A passage is a set of at least ``min_anchors`` common anchors that are equally far apart in both
    texts; the four numbers are the places, counted in words, of its first and last anchor in either.
    ``sought`` is a stated set of texts, smaller than ``docs``.  Null or short texts share nothing;
    repeated rows count once, null ids are kept, and other columns play no part.
    """
    def placed(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(F.col(id_col).alias(name), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
        keyed = rows.select(name, F.xxhash64(name, "text").alias(f"{name}_row"), F.explode(anchors(F.col("text"))).alias("anchor"))
        return keyed.select(name, f"{name}_row", F.col("anchor.hash").alias("hash"), F.col("anchor.position").alias(f"{name}_at"))

    common = placed(sought, "a").join(placed(docs, "b"), "hash")
    return (
        common.groupBy("a_row", "b_row", (F.col("b_at") - F.col("a_at")).alias("shift"))
        .agg(F.first("a").alias("sought_id"), F.first("b").alias("id"), F.min("a_at").alias("sought_from"),
             F.max("a_at").alias("sought_to"), F.count("hash").alias("n_anchors"))
        .where(F.col("n_anchors") >= min_anchors)
        .select("sought_id", "id", "sought_from", "sought_to", (F.col("sought_from") + F.col("shift")).alias("from"),
                (F.col("sought_to") + F.col("shift")).alias("to"), "n_anchors")
    )


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has the last quarter of its characters replaced by as many from
    the start of the next document in order of id, which shows how a fingerprint
    holds up when part of a text changes.  Null texts are empty; null ids come first;
    rows with the same id are in the order of their text's hash, and exact repeats
    count as one document but keep their rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    keyed = texts.withColumn("row", F.xxhash64("id", "text"))
    order = stored(
        with_row_index(
            keyed.select("id", "row", F.floor(F.length("text") / 4).cast("int").alias("moved")).distinct(), ["id", "row"], "at"
        ),
        "order",
    )
    count = order.count()
    ahead = order.select(F.pmod(F.col("at") - 1, F.lit(max(count, 1))).alias("at"), F.col("row").alias("next_row"))
    links = order.join(ahead, "at")
    # Both joins below read these same columns by row, so the texts are shuffled once; fingerprints are made behind it.
    sides = keyed.select("row", "text")
    following = (
        sides.withColumnRenamed("row", "next_row")
        .join(links, "next_row")
        .select("row", "id", "moved", F.substring("text", F.lit(1), F.col("moved")).alias("start"),
                fingerprint(anchors(F.col("text"))).alias("next"))
        .dropDuplicates(["row"])
    )
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("moved")), F.col("start"))
    return (
        sides.join(following, "row")
        .select("id", fingerprint(anchors(F.col("text"))).alias("own"), "next", F.length("text").cast("bigint").alias("n_chars"),
                edited.alias("edited"))
        .select("id", "own", "next", "n_chars", "edited", fingerprint(anchors(F.col("edited"))).alias("changed"))
        .select(
            "id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, of its edited copy, and their likeness."""
    return edited_fingerprints(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
