"""roadside: traffic-stop log analytics on Spark.

The package reads, profiles and cleans landed stop records, loads them into a
stop table, computes dashboard figures and reports, and predicts outcomes for
submitted forms. Every job is a composition of DataFrame operations, so Spark
plans, partitions and scales the work.

Layout:
    schema       column names and types of the stop table and landed CSV rows
    functions    Column expressions (rates, bands, plate and text rules, parsing)
    sources      readers and writers (stop table layouts, CSV, JDBC, folders)
    operators    DataFrame -> DataFrame building blocks and reports
    plans        jobs taking (spark, tables_dir): read the tables, run operators
    streaming    Structured Streaming jobs over landed CSV rows
"""

__version__ = "0.1.0"
