"""Structured Streaming jobs: the stream forms of the batch jobs in ``tidewater.plans``.

Stream jobs read a source with a declared schema, keep their state and
progress in a checkpoint below the cluster's shared checkpoint folder, and
write through idempotent ``foreachBatch`` sinks so a replayed micro-batch never
duplicates output.
"""
