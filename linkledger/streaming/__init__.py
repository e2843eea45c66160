"""Structured Streaming jobs: click ingest, chat mention counts and request limits.

Each job reads its table as a file stream with the declared schema and keeps a
checkpoint, so a stopped job resumes where it left off.  The click and mention
jobs post through ``foreachBatch`` into tables partitioned by date and batch
id: a replayed micro-batch overwrites exactly its own partitions, and a key
seen in an earlier micro-batch is found by an anti join against the posted
rows of the same dates only (repeats are exact copies, so they share the
date).  The limiter uses a watermarked windowed aggregation.
"""
