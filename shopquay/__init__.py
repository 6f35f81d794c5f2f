"""Ingest, validate and analyse e-commerce customer and clickstream data with PySpark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
