"""Reports over a typed Silver batch (``txn_silver``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.parsing import clock_seconds
from txnlake.jobs import sqltext as q
from txnlake.operators import activity, clean, fraud
from txnlake.operators.fraud import money_sum
from txnlake.schemas import SILVER_COLUMNS, SILVER_MONEY
from txnlake.session import materialize, read_table

SILVER_TEXT = ["type", "name_orig", "name_dest"]


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_silver")


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


SILVER = ", ".join(SILVER_COLUMNS)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraudulent and legitimate rows and their share of all labelled rows."""
    return activity.class_balance(_silver(spark, tables_dir))


CLASS_BALANCE_SQL = """
SELECT is_fraud, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM txn_silver WHERE is_fraud IS NOT NULL GROUP BY is_fraud
"""


def type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type texts ranked by how often they occur."""
    return activity.type_frequency(_silver(spark, tables_dir))


TYPE_FREQUENCY_SQL = """
SELECT type, count(*)::BIGINT AS rows,
       row_number() OVER (ORDER BY count(*) DESC, type ASC NULLS FIRST)::INT AS rank
FROM txn_silver GROUP BY type
"""


def fraud_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types carrying fraud ranked by fraud rows, with their total rows."""
    return activity.fraud_type_frequency(_silver(spark, tables_dir))


FRAUD_TYPE_FREQUENCY_SQL = """
SELECT type, fraud_rows, rows,
       row_number() OVER (ORDER BY fraud_rows DESC, type ASC NULLS FIRST)::INT AS rank
FROM (SELECT type, count_if(is_fraud)::BIGINT AS fraud_rows, count(*)::BIGINT AS rows
      FROM txn_silver GROUP BY type) WHERE fraud_rows > 0
"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each Silver money column."""
    return activity.describe_numeric(_silver(spark, tables_dir), SILVER_MONEY)


DESCRIBE_NUMERIC_SQL = _union_sql([
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
  stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min,
  quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
  quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM txn_silver"""
    for c in SILVER_MONEY
])


def amount_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of amounts below one million, per fraud class."""
    return activity.amount_box_stats(_silver(spark, tables_dir))


AMOUNT_BOX_STATS_SQL = """
WITH r AS (SELECT is_fraud, amount::DOUBLE AS amount FROM txn_silver
           WHERE amount < 1000000 AND is_fraud IS NOT NULL),
s AS (SELECT is_fraud, count(*)::BIGINT AS rows, quantile_cont(amount, 0.25) AS q1,
             quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
      FROM r GROUP BY is_fraud),
w AS (SELECT s.*, q3 - q1 AS iqr,
             (SELECT min(amount) FROM r WHERE r.is_fraud = s.is_fraud AND amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(amount) FROM r WHERE r.is_fraud = s.is_fraud AND amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM s)
SELECT is_fraud, rows, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM r WHERE r.is_fraud = w.is_fraud
          AND (amount < lower_whisker OR amount > upper_whisker))::BIGINT AS outliers
FROM w
"""


def impute_amount_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing amounts filled with the exact median of the known amounts, and flagged."""
    return activity.impute_median(_silver(spark, tables_dir))


IMPUTE_AMOUNT_MEDIAN_SQL = f"""
WITH v AS (SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS i, count(*) OVER () AS n
           FROM txn_silver WHERE amount IS NOT NULL),
c AS (SELECT sum((amount * 100)::BIGINT) AS cents FROM v
      WHERE i IN ((n - 1) // 2, n // 2)),
m AS (SELECT CAST(CAST((cents + 1) // 2 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS median FROM c)
SELECT type, coalesce(amount, (SELECT median FROM m)) AS amount, name_orig, old_balance_orig,
       new_balance_orig, name_dest, old_balance_dest, new_balance_dest, is_fraud, is_flagged_fraud,
       datetime, (amount IS NULL AND (SELECT median FROM m) IS NOT NULL) AS amount_imputed
FROM txn_silver
"""


def log_amount_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with amount_log = ln(amount + 1)."""
    return clean.log_amount(_silver(spark, tables_dir))


LOG_AMOUNT_COLUMN_SQL = f"""
SELECT {SILVER}, CASE WHEN amount::DOUBLE + 1 > 0 THEN ln(amount::DOUBLE + 1) END AS amount_log
FROM txn_silver
"""


def encode_text_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary codes of every Silver text column, with the rows holding each value."""
    return activity.encode_categories(_silver(spark, tables_dir), SILVER_TEXT)


ENCODE_TEXT_CATEGORIES_SQL = "WITH v AS (" + _union_sql(
    [f"SELECT '{c}' AS column_name, {c} AS value FROM txn_silver" for c in SILVER_TEXT]
) + """),
f AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM v GROUP BY ALL)
SELECT column_name, value,
       CASE WHEN value IS NULL THEN -1
            ELSE (row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY value) - 1) END::INT AS code,
       rows
FROM f
"""


def merchant_balance_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant receivers flagged, with their (never recorded) balances set to NULL."""
    return clean.mark_merchants(_silver(spark, tables_dir))


MERCHANT_BALANCE_NULLS_SQL = """
SELECT type, amount, name_orig, old_balance_orig, new_balance_orig, name_dest,
       CASE WHEN NOT coalesce(starts_with(name_dest, 'M'), false) THEN old_balance_dest END AS old_balance_dest,
       CASE WHEN NOT coalesce(starts_with(name_dest, 'M'), false) THEN new_balance_dest END AS new_balance_dest,
       is_fraud, is_flagged_fraud, datetime, coalesce(starts_with(name_dest, 'M'), false) AS is_merchant
FROM txn_silver
"""


def large_transfer_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How flagged rows split against the over-200,000 transfer rule and the label."""
    return activity.large_transfer_audit(_silver(spark, tables_dir))


LARGE_TRANSFER_FLAG_AUDIT_SQL = """
SELECT CASE WHEN type = 'TRANSFER' THEN amount > 200000.00 ELSE false END AS over_threshold,
       is_flagged_fraud, is_fraud, count(*)::BIGINT AS rows
FROM txn_silver GROUP BY ALL
"""


def balance_consistency_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: rows whose balances do not add up with the amount, sender and receiver."""
    return activity.balance_errors(_silver(spark, tables_dir))


BALANCE_CONSISTENCY_ERRORS_SQL = """
WITH r AS (
  SELECT type,
    amount IS NOT NULL AND old_balance_orig IS NOT NULL AND new_balance_orig IS NOT NULL AS oc,
    CASE WHEN type = 'CASH_IN' THEN old_balance_orig + amount
         ELSE greatest(0::DECIMAL(18,2), old_balance_orig - amount) END AS oe,
    coalesce(NOT starts_with(name_dest, 'M'), false) AND amount IS NOT NULL
      AND old_balance_dest IS NOT NULL AND new_balance_dest IS NOT NULL AS dc,
    CASE WHEN type = 'CASH_IN' THEN greatest(0::DECIMAL(18,2), old_balance_dest - amount)
         ELSE old_balance_dest + amount END AS de,
    new_balance_orig, new_balance_dest
  FROM txn_silver)
SELECT type, count_if(oc)::BIGINT AS orig_checked, count_if(oc AND new_balance_orig <> oe)::BIGINT AS orig_errors,
       count_if(dc)::BIGINT AS dest_checked, count_if(dc AND new_balance_dest <> de)::BIGINT AS dest_errors
FROM r GROUP BY type
"""


def hourly_volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows, money and frauds over the whole span, empty hours as zeros."""
    return activity.hourly_series(_silver(spark, tables_dir))


HOURLY_VOLUME_SERIES_SQL = """
WITH h AS (SELECT date_trunc('hour', datetime) AS hour, count(*)::BIGINT AS transactions,
                  coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount, count_if(is_fraud)::BIGINT AS frauds
           FROM txn_silver WHERE datetime IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h)
SELECT g.hour, coalesce(h.transactions, 0)::BIGINT AS transactions,
       coalesce(h.total_amount, 0)::DECIMAL(38,2) AS total_amount, coalesce(h.frauds, 0)::BIGINT AS frauds
FROM g LEFT JOIN h USING (hour)
"""


def fraud_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transactions, frauds, money lost to fraud and fraud rate."""
    return activity.by_day(_silver(spark, tables_dir))


FRAUD_BY_DAY_SQL = """
SELECT CAST(datetime AS DATE) AS day, count(*)::BIGINT AS transactions, count_if(is_fraud)::BIGINT AS frauds,
       coalesce(sum(amount) FILTER (WHERE is_fraud), 0)::DECIMAL(38,2) AS fraud_amount,
       count_if(is_fraud) / count(*) AS fraud_rate
FROM txn_silver WHERE datetime IS NOT NULL GROUP BY 1
"""


def fraud_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per hour of the day."""
    return activity.by_hour_of_day(_silver(spark, tables_dir))


FRAUD_BY_HOUR_OF_DAY_SQL = """
SELECT hour(datetime)::INT AS hour_of_day, count(*)::BIGINT AS transactions,
       count_if(is_fraud)::BIGINT AS frauds, count_if(is_fraud) / count(*) AS fraud_rate
FROM txn_silver WHERE datetime IS NOT NULL GROUP BY 1
"""


def top_fraud_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty senders with the most money in fraudulent transactions."""
    return activity.top_accounts(
        _silver(spark, tables_dir), "name_orig", 20, F.coalesce(F.col("is_fraud"), F.lit(False)),
        "fraud_rows", "fraud_amount",
    )


TOP_FRAUD_SENDERS_SQL = """
SELECT rank, account_code, fraud_rows, fraud_amount FROM (
  SELECT row_number() OVER (ORDER BY fraud_amount DESC, fraud_rows DESC, account_code)::INT AS rank, *
  FROM (SELECT name_orig AS account_code, count(*)::BIGINT AS fraud_rows,
               coalesce(sum(amount), 0)::DECIMAL(38,2) AS fraud_amount
        FROM txn_silver WHERE is_fraud AND name_orig IS NOT NULL GROUP BY 1))
WHERE rank <= 20
"""


def top_receivers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten receivers taking in the most money."""
    return activity.top_accounts(
        _silver(spark, tables_dir), "name_dest", 10, None, "rows", "received_amount"
    )


TOP_RECEIVERS_BY_AMOUNT_SQL = """
SELECT rank, account_code, rows, received_amount FROM (
  SELECT row_number() OVER (ORDER BY received_amount DESC, rows DESC, account_code)::INT AS rank, *
  FROM (SELECT name_dest AS account_code, count(*)::BIGINT AS rows,
               coalesce(sum(amount), 0)::DECIMAL(38,2) AS received_amount
        FROM txn_silver WHERE name_dest IS NOT NULL GROUP BY 1))
WHERE rank <= 10
"""


def merchant_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, revenue and distinct payers per merchant and day."""
    return activity.merchant_daily_revenue(_silver(spark, tables_dir))


MERCHANT_DAILY_REVENUE_SQL = f"""
SELECT name_dest AS merchant, CAST(datetime AS DATE) AS day, count(*)::BIGINT AS payments,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue, count(DISTINCT name_orig)::BIGINT AS payers
FROM txn_silver
WHERE {q.std_type('type')} = 'PAYMENT' AND starts_with(name_dest, 'M') AND datetime IS NOT NULL
GROUP BY 1, 2
"""


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: activity as sender and receiver, frauds sent, first and last seen."""
    return activity.account_activity(_silver(spark, tables_dir))


ACCOUNT_ACTIVITY_SUMMARY_SQL = """
WITH r AS (
  SELECT name_orig AS code, true AS sent, amount, is_fraud, datetime FROM txn_silver
  UNION ALL SELECT name_dest, false, amount, is_fraud, datetime FROM txn_silver)
SELECT code AS account_code, count_if(sent)::BIGINT AS sent_count,
       coalesce(sum(amount) FILTER (WHERE sent), 0)::DECIMAL(38,2) AS sent_amount,
       count_if(NOT sent)::BIGINT AS received_count,
       coalesce(sum(amount) FILTER (WHERE NOT sent), 0)::DECIMAL(38,2) AS received_amount,
       count_if(sent AND coalesce(is_fraud, false))::BIGINT AS fraud_sent,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM r WHERE code IS NOT NULL GROUP BY code
"""


def emptied_account_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and cash-outs that empty the sender, against the fraud label."""
    return fraud.emptied_account_summary(_silver(spark, tables_dir))


EMPTIED_ACCOUNT_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT {q.std_type('type')} AS transaction_type,
                  coalesce(amount > 0 AND old_balance_orig = amount AND new_balance_orig = 0, false) AS e,
                  coalesce(is_fraud, false) AS f FROM txn_silver)
SELECT transaction_type, count(*)::BIGINT AS rows, count_if(e)::BIGINT AS emptied_rows,
       count_if(e AND f)::BIGINT AS emptied_frauds, count_if(f)::BIGINT AS frauds
FROM r WHERE transaction_type IN ('TRANSFER', 'CASH_OUT') GROUP BY 1
"""


def transfer_then_cashout_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers to an account followed by that account cashing out the same amount within a day."""
    return fraud.transfer_cashout_pairs(_silver(spark, tables_dir))


TRANSFER_THEN_CASHOUT_PAIRS_SQL = f"""
WITH t AS (SELECT * FROM txn_silver WHERE {q.std_type('type')} = 'TRANSFER'),
c AS (SELECT * FROM txn_silver WHERE {q.std_type('type')} = 'CASH_OUT')
SELECT t.name_orig AS victim, t.name_dest AS mule, c.name_dest AS cashout_dest, t.amount,
       t.datetime AS transfer_time, c.datetime AS cashout_time,
       t.is_fraud AS transfer_fraud, c.is_fraud AS cashout_fraud
FROM t JOIN c ON c.name_orig = t.name_dest AND c.amount = t.amount
  AND c.datetime >= t.datetime AND c.datetime <= t.datetime + INTERVAL 24 HOUR
"""


def prior_day_sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with their sender's transactions and money in the preceding 24 hours."""
    silver = _silver(spark, tables_dir)
    return fraud.prior_activity(silver).select(*silver.columns, "prior_count", "prior_amount")


PRIOR_DAY_SENDER_ACTIVITY_SQL = f"""
WITH p AS (SELECT name_orig, datetime, count(*) AS n, sum(amount) AS amt FROM txn_silver
           WHERE name_orig IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
w AS (SELECT a.name_orig, a.datetime, coalesce(sum(b.n), 0)::BIGINT AS prior_count,
             coalesce(sum(b.amt), 0)::DECIMAL(38,2) AS prior_amount
      FROM p a LEFT JOIN p b ON a.name_orig = b.name_orig
        AND b.datetime >= a.datetime - INTERVAL 24 HOUR AND b.datetime < a.datetime
      GROUP BY 1, 2)
SELECT s.*, coalesce(w.prior_count, 0)::BIGINT AS prior_count,
       coalesce(w.prior_amount, 0)::DECIMAL(38,2) AS prior_amount
FROM txn_silver s LEFT JOIN w ON s.name_orig = w.name_orig AND s.datetime = w.datetime
"""


def fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row fraud features from the row and its sender's earlier 24 hours, label alongside."""
    return fraud.fraud_features(_silver(spark, tables_dir))


FRAUD_FEATURES_SQL = f"""
WITH p AS (SELECT name_orig, datetime, count(*) AS n FROM txn_silver
           WHERE name_orig IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
w AS (SELECT a.name_orig, a.datetime, coalesce(sum(b.n), 0)::BIGINT AS prior_count
      FROM p a LEFT JOIN p b ON a.name_orig = b.name_orig
        AND b.datetime >= a.datetime - INTERVAL 24 HOUR AND b.datetime < a.datetime
      GROUP BY 1, 2)
SELECT {q.std_type('s.type')} AS transaction_type, s.amount, s.datetime, hour(s.datetime)::INT AS hour_of_day,
       (s.old_balance_orig - s.amount - s.new_balance_orig)::DECIMAL(38,2) AS orig_error,
       (s.old_balance_dest + s.amount - s.new_balance_dest)::DECIMAL(38,2) AS dest_error,
       coalesce(s.amount > 0 AND s.old_balance_orig = s.amount AND s.new_balance_orig = 0, false) AS emptied,
       coalesce(starts_with(s.name_dest, 'M'), false) AS dest_is_merchant,
       coalesce(w.prior_count, 0)::BIGINT AS prior_count, s.is_fraud
FROM txn_silver s LEFT JOIN w ON s.name_orig = w.name_orig AND s.datetime = w.datetime
"""


def fraud_by_account_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending account and day with fraud: transactions, frauds, fraud money and receivers.

    The daily input of an alerting rule on senders; the distinct count is planned
    as a grouping by (sender, day, receiver) first, so a busy sender spreads out.
    """
    rows = _silver(spark, tables_dir).where(F.col("name_orig").isNotNull() & F.col("datetime").isNotNull())
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    out = rows.groupBy(F.col("name_orig").alias("account_code"), F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.count_if(fraud).cast("bigint").alias("frauds"),
        money_sum("amount", fraud).alias("fraud_amount"),
        F.count_distinct("name_dest").cast("bigint").alias("receivers"),
    )
    return out.where(F.col("frauds") > 0)


FRAUD_BY_ACCOUNT_DAY_SQL = """
SELECT * FROM (
  SELECT name_orig AS account_code, CAST(datetime AS DATE) AS day, count(*)::BIGINT AS transactions,
         count_if(coalesce(is_fraud, false))::BIGINT AS frauds,
         coalesce(sum(amount) FILTER (WHERE is_fraud), 0)::DECIMAL(38,2) AS fraud_amount,
         count(DISTINCT name_dest)::BIGINT AS receivers
  FROM txn_silver WHERE name_orig IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
WHERE frauds > 0
"""


def account_first_fraud_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robbed account, the hours from its first transaction to its first fraud.

    A mule that cashes out what a fraudulent transfer brought it is no victim of that.
    """
    rows = _silver(spark, tables_dir).select("type", "name_orig", "name_dest", "is_fraud", "datetime")
    robbed = fraud.thefts(rows).where("name_orig is not null").groupBy(F.col("name_orig").alias("account_code"))
    victims = materialize(robbed.agg(F.min("datetime").alias("first_fraud")))
    seen = rows.select(F.explode(F.array("name_orig", "name_dest")).alias("account_code"), "datetime")
    first = seen.join(victims.select("account_code"), "account_code", "left_semi").groupBy("account_code").agg(
        F.min("datetime").alias("first_seen")
    )
    return victims.join(first, "account_code").select(
        "account_code", "first_seen", "first_fraud",
        F.floor((clock_seconds("first_fraud") - clock_seconds("first_seen")) / 3600).alias("lead_hours"),
    )


_TYPE_SQL = "replace(upper(trim(type, chr(160) || chr(9) || chr(10) || chr(13) || ' ')), '-', '_')"
ACCOUNT_FIRST_FRAUD_LEAD_TIME_SQL = f"""
WITH f AS (SELECT *, {_TYPE_SQL} AS kind FROM txn_silver WHERE is_fraud),
v AS (SELECT name_orig AS account_code, min(datetime) AS first_fraud FROM f
      WHERE name_orig IS NOT NULL AND NOT (kind = 'CASH_OUT' AND EXISTS (
          SELECT 1 FROM f t WHERE t.kind = 'TRANSFER' AND t.name_dest = f.name_orig AND t.datetime <= f.datetime))
      GROUP BY 1),
s AS (SELECT account_code, min(datetime) AS first_seen FROM (
          SELECT name_orig AS account_code, datetime FROM txn_silver
          UNION ALL SELECT name_dest, datetime FROM txn_silver) GROUP BY 1)
SELECT account_code, first_seen, first_fraud,
       (epoch(first_fraud - first_seen) // 3600)::BIGINT AS lead_hours FROM v JOIN s USING (account_code)
"""
