"""Runnable jobs: each takes a SparkSession and a folder of stored tables.

The folder holds one Parquet table per name (``ad_log.parquet``,
``ad_messages.parquet``, ``send_log.parquet``, ``ip_ranges.parquet``,
``domain_suffixes.parquet``). Each job returns a DataFrame; nothing is
collected to the driver.
"""
