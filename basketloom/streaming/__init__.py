"""Structured Streaming jobs.

Rows are processed no matter how late they arrive, so no job uses a watermark. Each job maintains
an output table whose final contents are independent of micro-batch boundaries and restarts.
"""
