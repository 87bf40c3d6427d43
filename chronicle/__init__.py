"""chronicle: Spark-native analyses of dated and revised records.

The package turns three raw feeds -- parking occupancy readings, pharmacy
fills and insurance claim lines with their revisions -- into reports built
only from Spark DataFrame operations, so that the same code runs on a laptop
and on a cluster reading very large inputs.

Layout:

* ``sources``   -- declared schemas, checked CSV ingest, Parquet tables,
                   SQL views and a keyed table that accepts idempotent merges.
* ``functions`` -- column expressions: strict date parsing, month labels,
                   64-bit products, null-safe keys.
* ``operators`` -- general building blocks: running totals, first-row flags,
                   gaps to the next event, follow-up rules, versioning.
* ``plans``     -- the named parking, prescription and claims reports.
* ``streaming`` -- Structured Streaming jobs that keep the reports current.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
