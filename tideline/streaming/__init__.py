"""Structured Streaming jobs: keyed state with ``applyInPandasWithState`` and
idempotent ``foreachBatch`` sinks that rewrite only the partitions a batch
touches, so a replayed batch or a restart from the checkpoint gives the same
stored result."""
