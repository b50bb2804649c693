"""stockwise: inventory, purchasing and order-backlog analytics on Spark.

The library turns raw multi-company ERP extracts into typed tables and
computes stock on hand, monthly rollups, purchase-order status, supplier
lead times, spend reconciliation, backlog status and replenishment
plans.  Every operator is a function from DataFrames to a DataFrame;
the ``*_job(spark, root, ...)`` functions read the source tables from a
folder of Parquet files and run one report end to end.
"""

DEFAULT_AS_OF = "2026-06-30"
