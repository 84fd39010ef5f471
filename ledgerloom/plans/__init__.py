"""Jobs that write to the warehouse, including their inputs, write order and failure recovery.

Each table is updated atomically, and every job is safe to rerun after an interruption.
"""
