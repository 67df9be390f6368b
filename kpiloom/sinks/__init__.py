"""Sinks: tagged catalog tables with atomic snapshot switches, and file layouts
(rebalanced writes, compaction, month-partitioned exports)."""
