"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the tables it needs from ``<folder>/<table>.parquet``, runs the
library operators and returns the result as a DataFrame. Jobs that write
(telemetry tables, reports, extracts) write into a fresh folder under the
session's shared work folder and return what they wrote, read back.
"""
