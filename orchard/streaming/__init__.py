"""Structured Streaming jobs over the rating and play-count feeds.

Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted without losing or double counting rows: sinks are written
per micro-batch id with ``overwrite`` (a replayed batch rewrites its own
output), running aggregates and latest-per-key tables live in Spark's state
store, and each micro-batch appends only the keys it changed."""
