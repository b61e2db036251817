"""DataFrame operators of the study: each takes and returns DataFrames."""
