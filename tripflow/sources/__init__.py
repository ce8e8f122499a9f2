"""Readers that load source files into DataFrames."""
