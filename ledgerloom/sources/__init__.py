"""Parse raw CSV, JSON and HTML documents from the landing tables into typed rows.

Each source has a `parse_*` function that returns one row per document, with a `reason` that is null
unless the document is rejected, and functions that extract rows from the accepted documents.
"""
