"""Reusable plan shapes: skew-safe joins, exact order statistics, blocked top-k."""
