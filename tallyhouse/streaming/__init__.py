"""Structured Streaming jobs that keep stored tables up to date.

Each job takes streaming DataFrames and an output folder, and can be stopped and restarted at any
point. Late invoice and payroll rows must always be counted, so there is no watermark and state
grows without bound. State is kept on disk in Spark's state store, where a micro-batch can look up
its own keys without a full scan.
"""
