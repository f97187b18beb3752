"""Structured Streaming versions of the incremental jobs.

Each function takes a streaming DataFrame (and static tables where needed), starts one
streaming query with a checkpoint, and returns the ``StreamingQuery``. Sinks are either
checkpointed file sinks (exactly-once appends) or ``foreachBatch`` writers that are idempotent
on the batch id, so a restart after a failure neither loses nor repeats output.
"""
