"""Readers for input tables and landed files, and writers for tables, reports and extracts."""
