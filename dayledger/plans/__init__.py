"""End-to-end jobs and reports.

Functions named after a job take ``(spark, tables_dir, ...)``: they read the
named Parquet tables of ``tables_dir`` and return the job's result as a
DataFrame. Jobs that read files, write sinks or run streams take explicit
paths.
"""
