"""The survey reports, as functions from DataFrame to DataFrame."""
