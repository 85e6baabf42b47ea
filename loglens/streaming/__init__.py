"""Incremental versions of the jobs on Structured Streaming.

Every query keeps its offsets and state in a checkpoint folder, so a stopped
and restarted run continues where it stopped. Running aggregates are
stateful streaming aggregations in update mode: each micro-batch writes the
keys it changed, with their new totals, to ``batch_id=<n>`` of an output
folder, overwriting that folder if the batch is replayed after a failure. The
current table is each key's row from its latest batch.
"""
