"""Reusable DataFrame operations for building jobs. None of them reads an input table by name."""
