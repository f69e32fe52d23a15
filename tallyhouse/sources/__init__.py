"""Readers that load tables, workbooks, archives and request logs into typed DataFrames."""
