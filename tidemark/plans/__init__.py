"""Reusable plan shapes that keep order-dependent work distributed."""
