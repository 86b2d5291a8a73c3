"""Batch jobs that write data: the producer, table refreshes, lake compaction and database snapshots."""
