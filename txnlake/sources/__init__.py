"""Readers and writers: landed CSV and Parquet, Silver and Gold tables, catalog views."""
