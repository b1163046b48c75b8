"""Structured Streaming jobs: incremental merge, live counts and sessions.

Every job keeps its state as plain Parquet snapshots, one per micro-batch,
written by ``foreachBatch`` into a new folder per attempt.  A batch reads the
newest complete snapshot of an *earlier* batch, so replaying a batch after a
failure recomputes the same snapshot instead of applying it twice.  The
streaming checkpoint records which batches are done.
"""
