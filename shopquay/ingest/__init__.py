"""Source table ingestion: full snapshots and incremental loads based on a high watermark."""
