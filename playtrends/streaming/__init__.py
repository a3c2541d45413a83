"""Structured Streaming versions of the jobs.

Each job takes a streaming DataFrame, usually from ``files.arriving_files``, and returns a writer
for ``files.run_available`` or ``files.run_continuously``. Plays can arrive years late, so no job
sets a watermark. Bounded state, such as one row per track, is kept in Spark's state store.
Unbounded state is kept in date-partitioned tables instead, and each micro-batch reads only the
affected partitions.
"""
