"""txnlake: cleaning, modelling and profiling of mobile-money ledgers on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), multi-step jobs
(``plans``), Structured Streaming jobs (``streaming``) and ready-made reports
over a folder of ledger tables (``jobs``).
"""

__version__ = "0.1.0"
