"""Structured Streaming versions of the ledger, review and sales-feed jobs.

Each stream keeps its running aggregate in Spark's checkpointed state
store and emits updated keys per micro-batch ("update" mode) into a
change log, one partition per batch id.  A batch replayed after a
failure overwrites only its own partition, so each input row counts
once across restarts; the current table is the newest change of each
key.
"""
