"""Business plans: each function maps input DataFrames to an output DataFrame."""
