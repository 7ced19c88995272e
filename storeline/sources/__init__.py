"""Readers and writers: declared-schema table reads, run-partitioned output,
state snapshots and the run file catalogue."""
