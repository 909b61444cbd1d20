"""Loads, audits and analytical views for the star-schema warehouse."""
