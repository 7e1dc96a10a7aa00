"""Column expressions that behave the same on batch and streaming DataFrames."""
