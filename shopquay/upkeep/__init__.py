"""Auditing and repairing landed data: reconciliation, backfills, deduplication and compaction."""
