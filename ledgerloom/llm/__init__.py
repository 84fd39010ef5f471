"""Corpus preprocessing for language model training: cleaning, deduplication, scoring, mixing and packing.

All operators follow these conventions and document any other edge cases individually:

- Words are delimited by ASCII whitespace. Null text is treated as an empty string.
- A document is identified by its `doc_id` and text together. Rows that match on both get the same result, and a
  null id is treated like any other id.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference are never read, regardless of their names. Functions that return
  documents pass those columns through unchanged.
"""
