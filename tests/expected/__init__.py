"""Brute-force, plain Python reference implementations that share no code with the library.

A table is a list of dicts. Each reference job takes the tables keyed by name and returns rows with
at least the columns of the Spark job of the same name.
"""
