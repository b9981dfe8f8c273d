"""Table-level operators over the corpus DataFrames."""
