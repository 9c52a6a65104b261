"""Lazy DataFrame operators: ingest, profiling, devices, activity, clustering."""
