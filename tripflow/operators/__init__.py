"""Analytics transformations that take and return DataFrames."""
