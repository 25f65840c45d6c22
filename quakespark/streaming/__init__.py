"""Streaming: stream events, alerts, watermarked window statistics, horizon dedup and their sinks.

The column logic is shared with batch: every function here accepts a
streaming or a static DataFrame.  ``sinks`` starts Structured Streaming
queries that upsert each micro-batch into keyed tables.
"""
