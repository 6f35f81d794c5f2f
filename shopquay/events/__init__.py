"""Clickstream analytics and ingestion of clickstream events from topic messages."""
