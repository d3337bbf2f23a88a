"""A corpus cleaning pipeline: toxic and poor texts go, copies and leaked test items go, the rest is encoded.

Every stage takes the documents that the one before it kept, reads them from Parquet
and returns documents again; the last one returns their encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.decontamination import without_leaks
from txnlake.llm.jaccard import alike_groups
from txnlake.llm.pieces import digests, encode_texts
from txnlake.llm.quality import score_quality, train_quality, training_labels
from txnlake.llm.texts import documents, stored, tokenizer_file
from txnlake.llm.toxicity import toxic_passages, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is more likely clean than toxic."""
    model = train_toxicity(docs, training_labels(spark, tables_dir))
    rejected = toxic_passages(_keyed(docs), model, "_key").where("score >= 0.5")
    return _without(docs, rejected)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score at least 0.3 for quality."""
    model = train_quality(docs, training_labels(spark, tables_dir))
    return _without(docs, score_quality(_keyed(docs), model, "_key").where("score < 0.3"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are 80 % alike: that with the smallest id.

    Equal texts are copies whatever their ids, so of repeated rows, and of copies without an id, one
    stays; a document with an id goes before one without.  Texts without words are no copies.
    """
    own = [F.xxhash64("text").alias("_key"), F.xxhash64("doc_id", "text").alias("_row")]
    rows = docs.select("doc_id", "text", *own)
    groups = alike_groups(rows, n=5, percent=80, id_col="_key").where("n_shingles > 0")
    groups = stored(groups.select(F.col("id").alias("_key"), "component_id").distinct(), "groups")
    each = rows.groupBy("_key", "_row").agg(F.min("doc_id").alias("doc_id"), F.count("_row").alias("n")).join(groups, "_key")
    each = stored(each, "members")
    first = each.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first"))
    # What leaves, and what stays but once; most documents are neither.
    changed = each.join(first, "component_id").select("_row", (F.col("_row") == F.col("first")).alias("_stays"), "n")
    changed = stored(changed.where("NOT _stays OR n > 1").drop("n"), "changed")
    judged = docs.withColumn("_row", own[1]).join(changed, "_row", "left")
    repeated = judged.where("_stays").dropDuplicates(["_row"])
    return judged.where("_stays IS NULL").unionByName(repeated).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and their decoded text."""
    return digests(encode_texts(docs, tokenizer_file("piece_bpe_32k.model")))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("text").alias("_key"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not among ``rejected`` (id: hash of a text)."""
    keys = stored(rejected.select("id").distinct(), "rejected")
    return docs.join(keys, F.xxhash64(docs["text"]) == keys["id"], "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on what the one before has written."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
