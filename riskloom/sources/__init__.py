"""I/O for raw tables, analyst-maintained definitions and job outputs."""
