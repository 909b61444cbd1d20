"""Regulatory reporting: classification, impairment, stress tests and unusual operations."""
