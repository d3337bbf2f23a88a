"""Benchmark decontamination: test items whose word shingles a document contains.

An item and a document are sets of hashed five-word shingles.  A document that has
at least the share t of an item's n shingles misses at most n - ceil(t n) of them, so
it has one of any n - ceil(t n) + 1.  Each item is therefore searched for by its
MinHash sketch, its smallest shingle hashes, of a length fixed for all items of its
size class: nothing above the threshold can be missed, however long the document.
Candidates are then verified by exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.texts import documents, stored


def with_shingles(df: DataFrame, text_col: str, n: int = 5) -> DataFrame:
    """Add ``shingles``: the distinct hashes of every ``n`` words in a row of a text.

    Words are runs of letters and digits in lower case.  A text of fewer words has
    one shingle, all of them; a text without words, or null, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def rows(h: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(h) - n), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(n))))
        return (
            F.when(F.size(h) >= n, F.array_distinct(each))
            .when(F.size(h) > 0, F.array(F.xxhash64(h)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    # Bound as a lambda's variable, the hashed words are computed once per text, not once per shingle.
    return df.withColumn("shingles", F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), rows)[0])


def _sketches(items: DataFrame, share: float) -> DataFrame:
    """(item, least, hash): each item's smallest hashes, as many as its size class needs."""
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    length = (largest - F.ceil(largest * share) + 1).cast("int")
    return items.select(
        "item", F.ceil(F.col("n_shingles") * share).alias("least"),
        F.explode(F.slice(F.sort_array("shingles"), 1, length)).alias("hash"),
    )


def leaked_items(
    docs: DataFrame, items: DataFrame, share: float = 0.8, n: int = 5, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(text_key, item, containment): texts of ``docs`` with at least ``share`` of an item's shingles.

    ``text_key`` is the 64-bit hash of the text, so equal texts have one row per item.
    Items without words match nothing; an item shorter than a shingle matches texts
    that consist of just its words.  A null item key is kept as null.
    """
    kept = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text")).distinct()
    known = stored(
        with_shingles(kept, "item_text", n)
        .select("item", F.xxhash64("item", "item_text").alias("item_key"), "shingles", F.size("shingles").alias("n_shingles"))
        .where("n_shingles > 0"),
        "items",
    )
    sketches = stored(_sketches(known.withColumn("item", F.col("item_key")), share), "sketches")
    keyed = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = (
        with_shingles(keyed, "text", n)
        .select("text_key", F.size("shingles").alias("size"), F.explode("shingles").alias("hash"))
        .join(sketches, "hash")
        .where(F.col("size") >= F.col("least"))
        .select("text_key", F.col("item").alias("item_key"))
        .distinct()
    )
    candidates = stored(found, "candidates")
    suspects = keyed.join(candidates.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    shared = (
        with_shingles(suspects, "text", n)
        .select("text_key", F.explode("shingles").alias("hash"))
        .join(known.select("item_key", F.explode("shingles").alias("hash")), "hash")
        .groupBy("text_key", "item_key")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return (
        shared.join(candidates, ["text_key", "item_key"])
        .join(known.select("item_key", "item", "n_shingles"), "item_key")
        .withColumn("containment", F.col("shared") / F.col("n_shingles"))
        .where(F.col("containment") >= share)
        .select("text_key", "item", "containment")
    )


def without_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no test item; a null text contains none."""
    leaked = stored(leaked_items(docs, items, share, text_col=text_col).select("text_key").distinct(), "leaked")
    return docs.join(leaked, F.xxhash64(docs[text_col]) == leaked["text_key"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, containment) for every document that contains a benchmark item."""
    docs = documents(spark, tables_dir)
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    leaked = stored(leaked_items(docs, items), "leaked")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(leaked, "text_key").select(
        "doc_id", F.col("item").alias("item_id"), "containment"
    )
