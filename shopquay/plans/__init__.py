"""End-to-end pipelines that chain sources, operators and sinks."""
