"""Readers: the billing tables, landed API response pages and CSV export files."""
