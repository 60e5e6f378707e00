"""Readers and parsers that turn landed logs into typed DataFrames."""
