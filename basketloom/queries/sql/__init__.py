"""DuckDB SQL reference implementations of the queries, run on the same tables by the tests.

Each statement is named after the corresponding query, in upper case.
"""
