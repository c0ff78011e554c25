"""Table transforms. Every function takes and returns lazy DataFrames."""
