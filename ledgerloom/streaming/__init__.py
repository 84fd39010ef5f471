"""Structured Streaming jobs that incrementally update warehouse tables as data arrives.

Statements can arrive weeks late and must still be included, so no job sets a watermark. The final
tables do not depend on arrival order, batch boundaries or restarts.
"""
