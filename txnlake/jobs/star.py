"""Reports and jobs over the star schema built from Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.jobs import sqltext as q
from txnlake.operators.fraud import fraud_by_type as _fraud_by_type
from txnlake.plans.modelling import build_star, read_star
from txnlake.session import new_run_dir, read_table
from txnlake.operators import quality, star as star_ops
from txnlake.operators.keys import with_row_index
from txnlake.operators.profile import schema_report as _schema_report
from txnlake.schemas import SILVER_COLUMNS, SILVER_ORDER
from txnlake.sources.sinks import (
    publish_table,
    read_current,
    write_partitions,
    write_version,
)

def fraud_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud indicators per standardised type, read from the star built over Silver."""
    silver = read_table(spark, tables_dir, "txn_silver")
    star = read_star(spark, build_star(silver, new_run_dir(spark, "star")))
    return _fraud_by_type(star.transaction, star.transaction_type).select(
        "transaction_type", "transactions", "frauds", "total_amount", "fraud_amount", "fraud_rate"
    )


FRAUD_BY_TYPE_SQL = f"""
SELECT {q.std_type('type')} AS transaction_type,
       count(*)::BIGINT AS transactions,
       count_if(is_fraud)::BIGINT AS frauds,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud), 0)::DECIMAL(38,2) AS fraud_amount,
       count_if(is_fraud) / count(*) AS fraud_rate
FROM txn_silver
WHERE type IS NOT NULL AND name_orig IS NOT NULL AND name_dest IS NOT NULL
GROUP BY 1
"""


SILVER = ", ".join(SILVER_COLUMNS)
SILVER_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in SILVER_ORDER)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_silver")


def dense_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver row with a repeatable key, dense from 0 in time order."""
    silver = _silver(spark, tables_dir).select(*SILVER_COLUMNS)
    return with_row_index(silver, SILVER_ORDER, "row_key")


DENSE_SURROGATE_KEYS_SQL = f"""
SELECT (row_number() OVER (ORDER BY {SILVER_ORDER_SQL}) - 1)::BIGINT AS row_key, {SILVER} FROM txn_silver
"""


def dim_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct Silver type text with an int key in code-point order."""
    return star_ops.transaction_type_dimension(_silver(spark, tables_dir))


DIM_TRANSACTION_TYPE_SQL = """
SELECT (row_number() OVER (ORDER BY type ASC NULLS FIRST) - 1)::INT AS type_id, type AS transaction_type
FROM (SELECT DISTINCT type FROM txn_silver)
"""


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code seen as sender or receiver, with a bigint key in code-point order."""
    return star_ops.account_dimension(_silver(spark, tables_dir))


_ACCOUNTS_SQL = """
SELECT account_code, (row_number() OVER (ORDER BY account_code ASC NULLS FIRST) - 1)::BIGINT AS account_id
FROM (SELECT name_orig AS account_code FROM txn_silver UNION SELECT name_dest FROM txn_silver)
"""
DIM_ACCOUNT_SQL = _ACCOUNTS_SQL


def lookup_type_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with the stored type key, by exact type text; unmatched rows dropped."""
    silver = _silver(spark, tables_dir)
    types = read_table(spark, tables_dir, "txn_types")
    joined = star_ops.lookup_type(silver, types, "inner")
    return joined.select("type", "type_id", *[c for c in SILVER_COLUMNS if c != "type"])


LOOKUP_TYPE_IDS_SQL = """
SELECT s.type, t.type_id, s.amount, s.name_orig, s.old_balance_orig, s.new_balance_orig, s.name_dest,
       s.old_balance_dest, s.new_balance_dest, s.is_fraud, s.is_flagged_fraud, s.datetime
FROM txn_silver s JOIN txn_types t ON s.type = t.transaction_type
"""


def lookup_account_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with stored sender and receiver keys; unmatched rows dropped."""
    silver = _silver(spark, tables_dir)
    accounts = read_table(spark, tables_dir, "account_keys")
    joined = star_ops.lookup_accounts(silver, accounts, "inner")
    return joined.select("orig_account_id", "dest_account_id", *SILVER_COLUMNS)


LOOKUP_ACCOUNT_IDS_SQL = f"""
SELECT o.account_id AS orig_account_id, d.account_id AS dest_account_id, s.*
FROM txn_silver s JOIN account_keys o ON s.name_orig = o.account_code
JOIN account_keys d ON s.name_dest = d.account_code
"""


def fact_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-column fact keyed against dimensions built from the same Silver."""
    silver = _silver(spark, tables_dir)
    types = star_ops.transaction_type_dimension(silver)
    accounts = star_ops.account_dimension(silver)
    return star_ops.transaction_fact(silver, types, accounts)


_FACT_SQL = f"""
WITH t AS ({DIM_TRANSACTION_TYPE_SQL}),
a AS ({_ACCOUNTS_SQL}),
k AS (SELECT (row_number() OVER (ORDER BY {SILVER_ORDER_SQL}) - 1)::BIGINT AS transaction_id, *
      FROM txn_silver WHERE type IS NOT NULL AND name_orig IS NOT NULL AND name_dest IS NOT NULL)
SELECT k.transaction_id, t.type_id, o.account_id AS orig_account_id, d.account_id AS dest_account_id,
       k.old_balance_orig, k.new_balance_orig, k.old_balance_dest, k.new_balance_dest, k.amount,
       k.is_fraud, k.is_flagged_fraud, k.datetime, t.transaction_type, k.name_orig, k.name_dest
FROM k JOIN t ON k.type = t.transaction_type JOIN a o ON k.name_orig = o.account_code
JOIN a d ON k.name_dest = d.account_code
"""
FACT_TRANSACTION_SQL = f"""
SELECT transaction_id, type_id, orig_account_id, dest_account_id, old_balance_orig, new_balance_orig,
       old_balance_dest, new_balance_dest, amount, is_fraud, is_flagged_fraud, datetime
FROM ({_FACT_SQL})
"""

STAR_COLUMNS = [
    "transaction_id", "type_id", "transaction_type", "orig_account_id", "name_orig",
    "dest_account_id", "name_dest", "old_balance_orig", "new_balance_orig", "old_balance_dest",
    "new_balance_dest", "amount", "is_fraud", "is_flagged_fraud", "datetime",
]


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star (type and account dimensions, fact) and return the fact joined back."""
    silver = _silver(spark, tables_dir)
    star = read_star(spark, build_star(silver, new_run_dir(spark, "star")))
    return star.joined().select(*STAR_COLUMNS)


BUILD_STAR_SCHEMA_SQL = f"SELECT {', '.join(STAR_COLUMNS)} FROM ({_FACT_SQL})"


def star_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lost or invented when the written star is joined back into Silver."""
    silver = _silver(spark, tables_dir).select(*SILVER_COLUMNS)
    star = read_star(spark, build_star(silver, new_run_dir(spark, "star")))
    recovered = star.joined().select(
        F.col("transaction_type").alias("type"), *[c for c in SILVER_COLUMNS if c != "type"]
    )
    return multiset_difference_counts(silver, recovered)


def multiset_difference_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """silver_rows, star_rows, missing_rows and extra_rows of two row multisets (NULL equals NULL)."""
    tagged = expected.withColumn("__e", F.lit(1)).withColumn("__a", F.lit(0)).unionByName(
        actual.withColumn("__e", F.lit(0)).withColumn("__a", F.lit(1))
    )
    groups = tagged.groupBy(*expected.columns).agg(F.sum("__e").alias("e"), F.sum("__a").alias("a"))
    return groups.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("star_rows"),
        F.coalesce(F.sum(F.greatest(F.col("e") - F.col("a"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("a") - F.col("e"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


STAR_ROUNDTRIP_CHECK_SQL = f"""
WITH r AS (SELECT transaction_type AS type, amount, name_orig, old_balance_orig, new_balance_orig, name_dest,
                  old_balance_dest, new_balance_dest, is_fraud, is_flagged_fraud, datetime FROM ({_FACT_SQL}))
SELECT (SELECT count(*) FROM txn_silver)::BIGINT AS silver_rows, (SELECT count(*) FROM r)::BIGINT AS star_rows,
       (SELECT count(*) FROM (SELECT {SILVER} FROM txn_silver EXCEPT ALL SELECT * FROM r))::BIGINT AS missing_rows,
       (SELECT count(*) FROM (SELECT * FROM r EXCEPT ALL SELECT {SILVER} FROM txn_silver))::BIGINT AS extra_rows
"""


def upsert_account_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge accounts first seen in Silver into the stored account dimension.

    The stored dimension is copied into a versioned table; the merged dimension
    is written as its next version in one commit and read back.
    """
    silver = _silver(spark, tables_dir)
    base = f"{new_run_dir(spark, 'accounts')}/account"
    write_version(read_table(spark, tables_dir, "account_keys"), base)
    stored = read_current(spark, base)
    merged = star_ops.upsert_accounts(silver, stored)
    write_version(merged.select("account_code", "account_id", "is_new"), base)
    return read_current(spark, base)


UPSERT_ACCOUNT_KEYS_SQL = """
WITH m AS (SELECT coalesce(max(account_id), -1) AS m FROM account_keys),
n AS (SELECT DISTINCT code FROM (SELECT name_orig AS code FROM txn_silver UNION ALL SELECT name_dest FROM txn_silver)
      WHERE code IS NOT NULL AND code NOT IN (SELECT account_code FROM account_keys WHERE account_code IS NOT NULL))
SELECT account_code, account_id, false AS is_new FROM account_keys
UNION ALL
SELECT code, (SELECT m FROM m) + row_number() OVER (ORDER BY code), true FROM n
"""


def fact_against_stored_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows keyed against the stored type and account dimensions, unknown keys NULL."""
    silver = _silver(spark, tables_dir)
    types = read_table(spark, tables_dir, "txn_types")
    accounts = star_ops.unique_account_keys(read_table(spark, tables_dir, "account_keys"))
    keyed = star_ops.lookup_accounts(star_ops.lookup_type(silver, types, "left"), accounts, "left")
    return keyed.select("type_id", "orig_account_id", "dest_account_id", *SILVER_COLUMNS)


FACT_AGAINST_STORED_DIMS_SQL = """
WITH a AS (SELECT account_code, min(account_id) AS account_id FROM account_keys
           WHERE account_code IS NOT NULL GROUP BY 1)
SELECT t.type_id, o.account_id AS orig_account_id, d.account_id AS dest_account_id, s.*
FROM txn_silver s LEFT JOIN txn_types t ON s.type = t.transaction_type
LEFT JOIN a o ON s.name_orig = o.account_code LEFT JOIN a d ON s.name_dest = d.account_code
"""


def integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the star model's key, reference and width rules."""
    return quality.integrity_violations(
        _silver(spark, tables_dir),
        read_table(spark, tables_dir, "account_keys"),
        read_table(spark, tables_dir, "txn_types"),
    )


INTEGRITY_CHECKS_SQL = """
SELECT 'account_code_null' AS rule, (SELECT count(*) FROM account_keys WHERE account_code IS NULL)::BIGINT AS violations
UNION ALL SELECT 'account_code_duplicate', (SELECT count(account_code) - count(DISTINCT account_code) FROM account_keys)::BIGINT
UNION ALL SELECT 'account_id_duplicate', (SELECT count(*) - count(DISTINCT account_id) FROM account_keys)::BIGINT
UNION ALL SELECT 'type_id_duplicate', (SELECT count(*) - count(DISTINCT type_id) FROM txn_types)::BIGINT
UNION ALL SELECT 'orig_account_missing', (SELECT count(*) FROM txn_silver s WHERE NOT EXISTS
  (SELECT 1 FROM account_keys a WHERE a.account_code = s.name_orig))::BIGINT
UNION ALL SELECT 'dest_account_missing', (SELECT count(*) FROM txn_silver s WHERE NOT EXISTS
  (SELECT 1 FROM account_keys a WHERE a.account_code = s.name_dest))::BIGINT
UNION ALL SELECT 'type_missing', (SELECT count(*) FROM txn_silver s WHERE NOT EXISTS
  (SELECT 1 FROM txn_types t WHERE t.transaction_type = s.type))::BIGINT
UNION ALL SELECT 'account_code_too_long', (SELECT count(*) FROM txn_silver
  WHERE length(name_orig) > 15 OR length(name_dest) > 15)::BIGINT
UNION ALL SELECT 'type_too_long', (SELECT count(*) FROM txn_silver WHERE length(type) > 10)::BIGINT
"""


def publish_gold_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star built from Silver as catalog tables and report what was published."""
    silver = _silver(spark, tables_dir)
    paths = build_star(silver, new_run_dir(spark, "gold"))
    published = []
    for name, path in (("transaction_type", paths.transaction_type), ("account", paths.account),
                       ("transaction", paths.transaction)):
        publish_table(spark, name, path)
        table = spark.table(f"`{name}`")
        published.append(table.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).cast("int").alias("column_count")
        ))
    out = published[0]
    for p in published[1:]:
        out = out.unionByName(p)
    return out


PUBLISH_GOLD_VIEWS_SQL = """
SELECT 'transaction_type' AS table_name, (SELECT count(DISTINCT type) + max(CASE WHEN type IS NULL THEN 1 ELSE 0 END) FROM txn_silver)::BIGINT AS row_count, 2::INT AS column_count
UNION ALL SELECT 'account', (SELECT count(*) FROM (SELECT name_orig FROM txn_silver UNION SELECT name_dest FROM txn_silver))::BIGINT, 2::INT
UNION ALL SELECT 'transaction', (SELECT count(*) FROM txn_silver WHERE type IS NOT NULL AND name_orig IS NOT NULL AND name_dest IS NOT NULL)::BIGINT, 12::INT
"""


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type and present values of every column of the raw, Silver and stored dimension tables."""
    out = None
    for name in ("txn_landing", "txn_silver", "account_keys", "txn_types"):
        part = _schema_report(read_table(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def write_silver_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver partitioned by calendar day and report rows stored per day, read back."""
    silver = _silver(spark, tables_dir)
    path = f"{new_run_dir(spark, 'silver_by_day')}/txn_silver"
    write_partitions(silver.withColumn("day", F.to_date("datetime")), path, ["day"])
    # Without any day the folder's name alone would not tell its type.
    stored = spark.read.schema(f"{silver.columns[0]} {silver.dtypes[0][1]}, day date").parquet(path)
    return stored.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


WRITE_SILVER_BY_DAY_SQL = "SELECT CAST(datetime AS DATE) AS day, count(*)::BIGINT AS rows FROM txn_silver GROUP BY 1"
