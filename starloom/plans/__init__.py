"""Batch jobs and reports.

Each job is a function of ``(spark, data_dir)`` that reads its tables from ``data_dir`` and
returns a DataFrame. Jobs that write also take an ``output_dir``; without one they write to a
new scratch folder that exists for the lifetime of the Spark application.
"""
