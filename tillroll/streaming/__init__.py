"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a trigger ``interval``. With ``interval=None`` it processes
all available data and stops. The checkpoint is stored in ``_checkpoint`` inside the output table,
so restarting with the same directory resumes with exactly-once semantics, while a new directory
reprocesses the stream from the beginning.
"""
