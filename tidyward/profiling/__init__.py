"""Profiling reports for raw tables. Each covers any number of tables and columns in a fixed number of scans."""
