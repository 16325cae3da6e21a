"""Structured Streaming jobs that incrementally update persistent tables.

Each job's `writer` takes its input streams and returns a `DataStreamWriter` with the checkpoint
set; the caller chooses the trigger and starts it. After a shutdown or failure, a job resumes from
the state in its folder.
"""
