"""Incremental and streaming loads give the batch result, whatever the batch boundaries."""

from __future__ import annotations

import time
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import normalize
from txnlake.jobs import landing
from txnlake.plans import incremental
from txnlake.schemas import LEDGER_COLUMNS, SILVER_COLUMNS
from txnlake.session import new_run_dir, read_table, table_path
from txnlake.sources.landing import read_landing_parquet


def test_incremental_rows_equal_one_batch_run(spark, sf0001):
    inc = landing.incremental_file_load(spark, sf0001)
    batch = landing.clean_to_silver(spark, sf0001)
    as_silver = inc.select(F.col("transaction_type").alias("type"), *[c for c in SILVER_COLUMNS if c != "type"])
    assert normalize(r for r in as_silver.collect()) == normalize(r for r in batch.collect())
    stored = {r.account_code: r.account_id for r in read_table(spark, sf0001, "account_keys")
              .where("account_code IS NOT NULL").groupBy("account_code").agg(F.min("account_id").alias("account_id")).collect()}
    for r in inc.collect():
        if r.name_orig in stored:
            assert r.orig_account_id == stored[r.name_orig]
        if r.name_dest in stored:
            assert r.dest_account_id == stored[r.name_dest]
    types = {r.transaction_type: r.type_id for r in read_table(spark, sf0001, "txn_types").collect()}
    for r in inc.collect():
        if r.transaction_type in types:
            assert r.type_id == types[r.transaction_type]


def test_incremental_rerun_loads_nothing_twice(spark, sf0001):
    state = incremental.LoadState(new_run_dir(spark, "inc-test"))
    land = read_landing_parquet(spark, table_path(sf0001, "txn_landing"))
    incremental.initialize(spark, state, read_table(spark, sf0001, "txn_types"), read_table(spark, sf0001, "account_keys"))
    assert incremental.load_new_files(spark, land, state) > 0
    first = incremental.loaded_fact(spark, state).count()
    assert incremental.load_new_files(spark, land, state) == 0
    assert incremental.loaded_fact(spark, state).count() == first


def _bus_in_files(spark, sf0001, folder, parts):
    # The bus table split into files that land in broker-time order.
    bus = read_table(spark, sf0001, "txn_messages").withColumn(
        "__q", F.ntile(parts).over(Window.orderBy("broker_time", "partition_id", "msg_offset")))
    for i in range(1, parts + 1):
        bus.where(F.col("__q") == i).drop("__q").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_first_load_without_complete_rows(spark, sf0001):
    landing = read_table(spark, sf0001, "txn_landing")
    broken = landing.limit(5).withColumns({"type": F.lit(None).cast("string"), "source_file": F.lit("broken.csv")})
    state = incremental.LoadState(new_run_dir(spark, "empty-first"))
    incremental.initialize(spark, state, read_table(spark, sf0001, "txn_types"), read_table(spark, sf0001, "account_keys"))
    assert incremental.load_new_files(spark, broken, state) > 0
    assert incremental.loaded_fact(spark, state).count() == 0


def test_a_run_keys_only_its_own_accounts(spark):
    """Stored codes keep their smallest key, new ones get keys above all stored, and other accounts stay out."""
    state = incremental.LoadState(new_run_dir(spark, "run-keys"))
    accounts = spark.createDataFrame([("C1", 7), ("C1", 3), ("C2", 4), ("C9", 9), (None, 12)], "account_code string, account_id bigint")
    types = spark.createDataFrame([(0, "DEBIT")], "type_id int, transaction_type string")
    incremental.initialize(spark, state, types, accounts)
    silver = spark.createDataFrame([("C1", "M5"), ("C2", "C1"), ("C4", "M5")], "name_orig string, name_dest string")
    for _ in range(2):  # a retried run finds the keys that it gave before
        keys = incremental._account_keys(spark, state, silver).collect()
        assert sorted(map(tuple, keys)) == [("C1", 3), ("C2", 4), ("C4", 13), ("M5", 14)]


def test_redelivered_rows_are_told_by_every_text(spark):
    """Made-up rows that differ only in where a text ends, or in NULL against an empty text."""
    def row(orig, dest_balance, new_balance, name):
        return ("5", "DEBIT", "1.0", orig, "2", "1", "M1", dest_balance, new_balance, "0", "0", name)

    first = [row("C1", "1", "23", "a"), row("C1", None, "", "a")]
    later = [row("C1", "12", "3", "b"), row("C1", "", None, "b"), *[(*r[:-1], "b") for r in first]]
    schema = ", ".join(f"{c} string" for c in LEDGER_COLUMNS) + ", source_file string"
    landed = spark.createDataFrame(first + later, schema).withColumn(
        "landed_at", F.when(F.col("source_file") == "a", F.lit("2025-01-02")).otherwise(F.lit("2025-01-09")).cast("timestamp"))
    state = incremental.LoadState(new_run_dir(spark, "redelivered"))
    incremental.initialize(spark, state, spark.createDataFrame([], "type_id int, transaction_type string"),
                           spark.createDataFrame([], "account_code string, account_id bigint"))
    for loaded, source in ((2, "a"), (4, "b")):
        assert incremental.load_new_files(spark, landed.where(F.col("source_file") == source), state) == 1
        assert incremental.loaded_fact(spark, state).count() == loaded
