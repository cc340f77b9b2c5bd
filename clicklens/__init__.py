"""clicklens: e-commerce clickstream ETL and session analytics on Spark.

The library turns tab-separated action logs into a date-partitioned fact
table, groups actions into sessions, selects audiences from JSON task
parameters and reports on them.  Every job is a DataFrame transformation
built from Spark's own functions, so Catalyst can prune, push down and
plan it for a cluster.
"""

__version__ = "0.1.0"
