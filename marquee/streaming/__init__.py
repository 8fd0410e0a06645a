"""Structured Streaming versions of the ingest, serving and monitoring jobs.

Each ``start_*`` function streams from a source directory and stores its checkpoint alongside its output, so
calling it again with the same paths resumes from the checkpoint.
"""
