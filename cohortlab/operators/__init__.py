"""DataFrame operators: each takes and returns DataFrames and is schema-agnostic."""
