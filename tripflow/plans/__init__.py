"""End-to-end jobs. Each takes paths and table names and is safe to rerun."""
