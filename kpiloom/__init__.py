"""kpiloom: a Spark-native pipeline that turns raw public-sector performance feeds
(CSV deliveries of entities, indicators, measurements, surveys and training
programmes) into clean tables and a star schema, with the reporting, monitoring
and maintenance jobs a data team runs around it.

Layout:
  functions/  column expressions (standardisers, conversions, derived measures)
  operators/  generic DataFrame operators (quality rules, latest row per key,
              dimension lookups, change feeds, merges, ordered prefix sums)
  sources/    raw tables, CSV records from delivered lines, schema evolution,
              incremental ingest
  sinks/      tagged tables, rebalanced, compacted and partitioned writes
  plans/      the domain model: clean layer, star schema, analytics, refresh jobs
  streaming/  Structured Streaming versions of the clean/fact/dimension jobs
"""

__version__ = "0.1.0"
