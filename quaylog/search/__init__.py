"""Keyword, vector and hybrid search. Each job processes a table of requests as one batch."""
