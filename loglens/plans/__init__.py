"""End-to-end jobs over the stored tables.

Each module has DataFrame-to-DataFrame functions that hold the logic, and
``*_job(spark, tables_dir)`` functions that read the stored Parquet tables
from ``tables_dir`` and run one job over all of their rows.
"""
