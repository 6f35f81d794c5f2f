"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Jobs do not drop late data, so none uses a watermark by default. Small state is kept in Spark's
state store. State that grows with the data is kept in the output tables.
"""
