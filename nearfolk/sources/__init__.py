"""Readers for the recommender's tables and parsers for uploaded CSV files."""
