"""Runnable jobs: loads into catalog tables, ingestion runs, and one
function per job taking ``(spark, root)``."""
