"""Reports on facts, events and sessions. Each takes DataFrames and returns a DataFrame."""
