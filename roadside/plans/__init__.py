"""Jobs: each takes a session and a folder of tables and returns a DataFrame.

A job reads the tables it needs (Parquet scans with filter and column
pushdown), applies operators and returns the result without collecting it.
"""
