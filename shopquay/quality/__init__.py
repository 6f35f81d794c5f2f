"""Data quality: checks, suites, ingestion quality gates, profiling and trends."""
