"""Structured Streaming jobs. Each processes all available files, stops, and returns its result table.

Checkpoints are stored under ``out_dir``. When rerun with the same ``out_dir``, after new files arrive or after a
failure, a job resumes from its checkpoint with exactly-once semantics.
"""
