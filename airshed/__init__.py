"""airshed: air-quality time series on Spark.

The package keeps a registry of cities and their coordinates, turns landed
pollution responses into a deduplicated hourly observation ("gold") table with
rolling PM2.5 means, AQI categories and risk scores, merges overlapping batches
idempotently with run lineage, and answers the dashboard's snapshot, trend,
ranking and summary queries. Every operation is a DataFrame transformation, so
Catalyst plans it and the cluster runs it.

Layout:
    functions/   column expressions (text cleanup, keys, scores, JSON leaves)
    sources/     declared-schema readers and the file sinks
    operators/   DataFrame -> DataFrame building blocks, by domain
    plans/       whole jobs (one run, publishing) and the named queries
    streaming/   Structured Streaming ingest and gold refresh
"""

__version__ = "0.1.0"
