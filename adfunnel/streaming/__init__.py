"""Structured Streaming: message ingest into the raw table and the streaming hourly funnel."""
