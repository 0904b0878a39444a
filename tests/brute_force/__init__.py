"""Brute-force reference implementations of the queries, using Python lists."""
