"""Incremental survey reports and loads over export files as they land."""
