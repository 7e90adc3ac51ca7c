"""Reports on the fact tables and logs. Each takes DataFrames and returns a DataFrame."""
