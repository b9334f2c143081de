"""DataFrame operators.  Each takes and returns DataFrames and is lazy."""
