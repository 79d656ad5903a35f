"""Structured Streaming versions of the silver and gold loads.

Sources are folders of Parquet files read as a stream (one or more files per
micro-batch, in arrival order).  Sinks are exactly-once: the Parquet file sink
commits through its own log, and keyed sinks (``KeyedTable``) write one
partition per micro-batch so a replayed batch replaces, never adds, its rows.
Progress and operator state live in the checkpoint location, so a stopped job
restarts where it left off.
"""
