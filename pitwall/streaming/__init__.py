"""Structured Streaming jobs.

Every job reads a landed table as a file stream, keeps its state in the
query's checkpoint, and writes each micro-batch into a folder named by the
batch id. A batch replayed after a failure overwrites its own folder, so a
restart never loses or doubles rows. Readers fold unseen batches into a
compact current table (see ``compaction``).
"""
