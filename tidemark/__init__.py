"""tidemark: keep lake tables current from an operational source, on Spark.

The package snapshots source tables, extracts new rows past a high-water mark,
lands them as change batches, reduces a change log to the latest change per key
and merges it into typed lake tables. Every operator is a function from
DataFrames to DataFrames; only the jobs in ``tidemark.plans`` and
``tidemark.streaming`` touch storage.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
