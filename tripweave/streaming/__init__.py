"""Structured Streaming jobs that process survey data during fieldwork.

Rows can arrive weeks late and none may be dropped, so no job sets a watermark. Results depend only on which
rows have arrived, not on arrival order or micro-batch boundaries.
"""
