"""Reports and audits that take DataFrames and return a DataFrame."""
