"""DuckDB reference queries for the batch jobs, written against views named after the tables.

Each query constant and its module are named after the corresponding job and its module. Tests
compare the query results with the job output; the library itself never runs this SQL.
"""
