"""Incremental loading of landed files into Silver and the star.

State lives in one folder and survives restarts:

* ``loaded_files`` — the files each completed run loaded (written last: a run
  counts as done only once its files are logged);
* ``silver`` and ``transaction`` — one partition per run; each Silver row carries the
  digest of its ledger texts, by which rows delivered again in a later file are dropped;
* ``transaction_type`` and ``account`` — versioned dimensions; new type texts and
  account codes get ids above every stored id, stored ids never change.  A version of
  ``account`` holds only the codes that its run added.

A failed run leaves no entry in ``loaded_files``; the retry gets the same run
number, so it overwrites its own partial partitions instead of adding to them,
and finds any codes it already keyed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.parsing import step_to_datetime
from txnlake.operators.clean import cast_ledger_types, drop_missing, fill_unknown, rename_to_snake_case
from txnlake.operators.keys import dense_codes
from txnlake.operators.star import account_codes, lookup_accounts, lookup_type, max_key
from txnlake.schemas import LEDGER_COLUMNS, REQUIRED_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from txnlake.session import materialize
from txnlake.sources.sinks import committed_versions, read_appended, read_current, write_version

FACT_COLUMNS = [
    "transaction_type", "type_id", "name_orig", "orig_account_id", "name_dest", "dest_account_id",
    "amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest",
    "is_fraud", "is_flagged_fraud", "datetime",
]


_KEY_TYPES = {
    "transaction_type": T.StringType(), "type_id": T.IntegerType(),
    "orig_account_id": T.LongType(), "dest_account_id": T.LongType(),
}
FACT_SCHEMA = T.StructType([
    T.StructField(c, _KEY_TYPES[c] if c in _KEY_TYPES else SILVER_SCHEMA[c].dataType) for c in FACT_COLUMNS
])


def _with_run(schema: T.StructType) -> T.StructType:
    """``schema`` and the partition column, so that a table without rows yet can be read."""
    return T.StructType([*schema.fields, T.StructField("run", T.IntegerType())])


_STORED_SILVER = _with_run(T.StructType([*SILVER_SCHEMA.fields, T.StructField("digest", T.BinaryType())]))


@dataclass(frozen=True)
class LoadState:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_runs(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("run") < before)
    return df


def _write_run(df: DataFrame, path: str, run: int) -> None:
    (
        df.withColumn("run", F.lit(run).cast("int"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run").parquet(path)
    )


def _digest() -> Column:
    """128 bits of the SHA-256 of a row's ledger texts, each written with its length so that no two rows read alike."""
    texts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in LEDGER_COLUMNS]
    return F.substring(F.unhex(F.sha2(F.concat(*texts), 256)), 1, 16)


def _day(time: Column) -> Column:
    """Day number of a row's time, -1 without one.  A row delivered again has the same step, hence the same day."""
    return F.coalesce(F.unix_date(F.to_date(time)), F.lit(-1))


def _seen_digests(spark: SparkSession, state: LoadState, run: int, rows: DataFrame) -> DataFrame | None:
    """Digests of the rows that earlier runs loaded, of the days present in ``rows`` only."""
    if not _exists(spark, state.path("silver")):
        return None
    seen = spark.read.schema(_STORED_SILVER).parquet(state.path("silver")).where(F.col("run") < run)
    # The days are stored first, so that Spark knows how few they are.
    days = materialize(rows.select("step").distinct().select(_day(step_to_datetime("step")).alias("day")).distinct())
    return seen.select("digest", _day(F.col("datetime")).alias("day")).join(days, "day", "left_semi").select("digest")


def initialize(spark: SparkSession, state: LoadState, stored_types: DataFrame,
               stored_accounts: DataFrame) -> None:
    """Seed the versioned dimensions with the stored ones (only on the first run)."""
    if not committed_versions(spark, state.path("transaction_type")):
        write_version(stored_types.select("type_id", "transaction_type"), state.path("transaction_type"))
    if not committed_versions(spark, state.path("account")):
        write_version(stored_accounts.select("account_code", "account_id"), state.path("account"))


def next_run(spark: SparkSession, state: LoadState) -> int:
    log = _read_runs(spark, state.path("loaded_files"))
    if log is None:
        return 1
    top = log.agg(F.max("run")).first()[0]
    return 1 if top is None else int(top) + 1


def load_new_files(spark: SparkSession, landing: DataFrame, state: LoadState,
                   landed_until: _dt.datetime | None = None) -> int:
    """Load every file of ``landing`` not loaded before (landed by ``landed_until``).

    Returns the number of files loaded (0 when there was nothing new).
    """
    log = _read_runs(spark, state.path("loaded_files"))
    run = next_run(spark, state)
    files = landing.select("source_file", "landed_at").distinct()
    if landed_until is not None:
        files = files.where(F.col("landed_at") <= F.lit(landed_until))
    if log is not None:
        files = files.join(log.select("source_file"), "source_file", "left_anti")
    # One row per file of this run: pinned once, reused for the semi-join and the log.
    files = materialize(files)
    n_files = files.count()
    if n_files == 0:
        return 0
    # The range of landing times lets the scan skip what earlier and later files hold.
    first, last = files.agg(F.min("landed_at"), F.max("landed_at")).first()
    rows = landing.where(F.col("landed_at").between(first, last) | F.col("landed_at").isNull()).join(
        files.select("source_file"), "source_file", "left_semi"
    )

    # Complete, distinct ledger texts that no earlier run loaded.  Rows are shuffled once, by
    # their digest, which serves both the de-duplication and the comparison with earlier rows.
    fresh = drop_missing(rows, REQUIRED_COLUMNS).select(*LEDGER_COLUMNS, _digest().alias("digest")) \
        .repartition("digest").distinct()
    seen = _seen_digests(spark, state, run, rows)
    if seen is not None:
        fresh = fresh.join(seen, "digest", "left_anti")
    silver = rename_to_snake_case(cast_ledger_types(fill_unknown(fresh))).select(*SILVER_COLUMNS, "digest")
    _write_run(silver, state.path("silver"), run)
    silver = spark.read.schema(_STORED_SILVER).parquet(state.path("silver")).where(F.col("run") == run).select(*SILVER_COLUMNS)

    _extend_types(spark, state, silver)
    types = read_current(spark, state.path("transaction_type"))
    keyed = lookup_accounts(lookup_type(silver, types, "inner"), _account_keys(spark, state, silver), "inner")
    fact = keyed.select(F.col("type").alias("transaction_type"), *[c for c in FACT_COLUMNS if c != "transaction_type"])
    _write_run(fact, state.path("transaction"), run)

    # Commit: the run is done once its files are logged.
    _write_run(files, state.path("loaded_files"), run)
    return n_files


def _extend_types(spark: SparkSession, state: LoadState, silver: DataFrame) -> None:
    types = read_current(spark, state.path("transaction_type"))
    top = types.agg(F.max("type_id")).first()[0]
    start = -1 if top is None else int(top)
    fresh = silver.select(F.col("type").alias("transaction_type")).where(F.col("transaction_type").isNotNull()) \
        .join(types.select("transaction_type"), "transaction_type", "left_anti")
    if not fresh.isEmpty():
        new_types = dense_codes(fresh, "transaction_type", "__rank", "bigint").select(
            (F.col("__rank") + F.lit(start + 1)).cast("int").alias("type_id"), "transaction_type"
        )
        write_version(types.unionByName(new_types), state.path("transaction_type"))


def _account_keys(spark: SparkSession, state: LoadState, silver: DataFrame) -> DataFrame:
    """One key for each code in ``silver``: the smallest stored one, or a new one, which is stored.

    The stored accounts are shuffled once; all that follows handles the codes of this run only.
    """
    accounts = read_appended(spark, state.path("account"))
    codes = account_codes(silver).where(F.col("account_code").isNotNull()).distinct()
    stored = accounts.groupBy("account_code").agg(F.min("account_id").alias("account_id"))
    found = materialize(codes.join(stored, "account_code", "left"))
    known, unknown = found.where(F.col("account_id").isNotNull()), found.where(F.col("account_id").isNull())
    if unknown.isEmpty():
        return known
    first = max_key(accounts, "account_id") + 1
    new = dense_codes(unknown, "account_code", "__rank", "bigint").select(
        "account_code", (F.col("__rank") + F.lit(first)).alias("account_id")
    )
    write_version(new, state.path("account"))
    return known.unionByName(new)


def loaded_fact(spark: SparkSession, state: LoadState) -> DataFrame:
    """The fact after every completed run (runs not yet logged are left out)."""
    log = _read_runs(spark, state.path("loaded_files"))
    fact = spark.read.schema(_with_run(FACT_SCHEMA)).parquet(state.path("transaction"))
    # One row per completed run.
    done = log.select("run").distinct()
    return fact.join(F.broadcast(done), "run", "left_semi").select(*FACT_COLUMNS)
