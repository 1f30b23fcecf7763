"""Structured Streaming versions of ingest, de-duplication and the boards.

Every stream keeps its progress and state in a checkpoint folder, so a
restarted query resumes where it stopped. Sinks are exactly-once: the file
sink's commit log, or ``foreachBatch`` writes that overwrite the partitions of
their own batch (a replayed batch rewrites the same files).
"""
