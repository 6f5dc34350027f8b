"""Predefined jobs and reports over a folder of input tables.

Each takes (spark, data_dir) and returns a DataFrame; see `inputs` for the folder layout. Jobs that write use a new
namespace in the shared checkpoint folder and never modify their input. Each module has a companion `_sql` module that
computes the same results in DuckDB SQL, as an independent reference implementation for the tests.
"""
