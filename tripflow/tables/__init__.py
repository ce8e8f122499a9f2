"""Storage targets: the data lake, monthly tables, catalog tables and databases."""
