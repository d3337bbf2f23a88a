"""Ready-made reports and jobs over a folder of ledger tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``<name>.parquet``: ``txn_landing`` (raw landed rows), ``txn_silver``
(a typed batch), ``txn_messages`` (the message bus), ``account_keys`` and
``txn_types`` (stored dimensions).  Each returns a DataFrame; jobs that must
write do so under a fresh folder in the shared work root (``spark.checkpoint.dir``).
Where a report can also be stated in SQL, the SQL sits beside it as a constant
named ``<REPORT>_SQL`` and is used by the tests to check the Spark plan.
"""
