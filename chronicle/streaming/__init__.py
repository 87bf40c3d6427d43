"""Structured Streaming jobs that keep reports current as feed files arrive.

Every job reads a folder of feed files, Parquet or comma-separated text, as a
stream with a declared schema. Rows are stored with Spark's file sink and totals
are kept in its state store (``chronicle.streaming.common``); the stream's
checkpoint records which files were read. Together they give exactly-once
results across stops and restarts.
"""
