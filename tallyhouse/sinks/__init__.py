"""Output sinks for tables, workbooks and HTTP endpoints."""
