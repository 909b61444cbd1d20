"""Validation and monitoring of production model scores."""
