"""Inputs and outputs: raw tables, CSV files, the versioned table store and JDBC."""
