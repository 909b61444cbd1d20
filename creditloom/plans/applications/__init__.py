"""Cleaning, validation and analysis of loan applications."""
