"""Batch jobs, grouped by topic.

A job takes ``(spark, tables_dir)``, reads its tables from that directory and returns a DataFrame. Jobs that write
tables also take an output ``folder``. Each job is defined alongside its underlying transformation, which accepts any
DataFrames with the required columns.
"""
