"""Structured Streaming forms of the operators, with checkpointed recovery."""
