"""Exact window and aggregate computations for skewed groups that may be too large for a single task."""
