"""Review analytics on Spark.

Loads raw product-review files into a date-partitioned Parquet lake, reconciles
each load with its source, profiles data quality, writes exploration reports,
trains and applies a sentiment classifier and builds ALS product
recommendations. Every job is a chain of DataFrame operators, so Catalyst plans
the work and it scales with the cluster.
"""

__version__ = "0.1.0"
