"""Delivery of results: files, upsert feeds, key-value and document stores, JDBC."""
