"""Named entry points. Each takes a session and a folder of input tables and returns a DataFrame.

Entry points that write tables use a fresh scratch folder and return the data read back from it.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
