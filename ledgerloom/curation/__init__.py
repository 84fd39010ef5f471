"""The manually curated merchant and product mapping tables, and tools for labelling them."""
