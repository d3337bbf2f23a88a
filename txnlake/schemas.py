"""Declared schemas and column maps of the three layers.

Bronze is the landed ledger: eleven text columns exactly as written in the CSV
files, plus the landing file and time.  Silver is typed and snake_case.  Gold is
a star of a transaction-type dimension, an account dimension used as sender and
receiver, and a transaction fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven ledger columns of a landed CSV file, in file order.
LEDGER_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# Columns a landed row must carry (neither NULL nor "") to be kept.
REQUIRED_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "isFraud",
]

# Raw money columns and raw flag columns.
MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
FLAG_COLUMNS = ["isFraud", "isFlaggedFraud"]
TEXT_COLUMNS = ["type", "nameOrig", "nameDest"]

# Raw name -> Silver name.
RENAMES = {
    "nameOrig": "name_orig",
    "oldbalanceOrg": "old_balance_orig",
    "newbalanceOrig": "new_balance_orig",
    "nameDest": "name_dest",
    "oldbalanceDest": "old_balance_dest",
    "newbalanceDest": "new_balance_dest",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}

LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LEDGER_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LEDGER_COLUMNS])

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)

# Silver in column order.
SILVER_COLUMNS = [
    "type", "amount", "name_orig", "old_balance_orig", "new_balance_orig", "name_dest",
    "old_balance_dest", "new_balance_dest", "is_fraud", "is_flagged_fraud", "datetime",
]
SILVER_MONEY = ["amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("name_orig", T.StringType(), True),
        T.StructField("old_balance_orig", MONEY, True),
        T.StructField("new_balance_orig", MONEY, True),
        T.StructField("name_dest", T.StringType(), True),
        T.StructField("old_balance_dest", MONEY, True),
        T.StructField("new_balance_dest", MONEY, True),
        T.StructField("is_fraud", T.BooleanType(), True),
        T.StructField("is_flagged_fraud", T.BooleanType(), True),
        T.StructField("datetime", T.TimestampNTZType(), True),
    ]
)

# Total order of Silver rows used for repeatable row keys: time first, then every
# other column, so that only fully equal rows tie.
SILVER_ORDER = [
    "datetime", "type", "name_orig", "name_dest", "amount", "old_balance_orig",
    "new_balance_orig", "old_balance_dest", "new_balance_dest", "is_fraud", "is_flagged_fraud",
]

# Gold fact in column order.
FACT_COLUMNS = [
    "transaction_id", "type_id", "orig_account_id", "dest_account_id", "old_balance_orig",
    "new_balance_orig", "old_balance_dest", "new_balance_dest", "amount", "is_fraud",
    "is_flagged_fraud", "datetime",
]

# The five canonical transaction types.
KNOWN_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Widths declared by the data model for account codes and type names.
ACCOUNT_CODE_WIDTH = 15
TYPE_NAME_WIDTH = 10
