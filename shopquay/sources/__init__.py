"""Sources and sinks: files, databases, catalog tables and streams."""
