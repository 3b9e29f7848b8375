"""End-to-end batch jobs. Each takes DataFrames and writes tables to a target directory."""
