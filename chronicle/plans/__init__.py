"""Named reports over the parking, prescription and claims feeds.

Each report exists at two levels: a function of DataFrames that does the
work, and a function of ``(spark, folder)`` that reads the feeds from a
folder of Parquet tables and calls it.
"""
