"""Income reports, spending reports and pattern detection for card operations."""
