"""Structured Streaming jobs.

Each job reads an input table as a file stream, runs the batch operators on every micro-batch, and
returns the persisted result once the stream has caught up. State is persisted in tables, so late
data is never dropped, and replayed batches are detected by their tag. Rerun a job with the same
``work_dir`` to resume from its checkpoint.
"""
