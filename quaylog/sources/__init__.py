"""Readers for the store's tables and for folders of CSV and JSON files."""
