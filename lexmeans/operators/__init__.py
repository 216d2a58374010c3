"""Table-level operators over DataFrames."""
