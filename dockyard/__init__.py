"""dockyard: warehouse data work for bike-share trips on Spark.

The library loads staged CSV files with whole-file rejection, exports and
reloads Parquet, summarises trips by month, builds and flattens nested
station-day documents, masks personal columns by role or tag, extracts email
domains, and keeps a monthly fact table current from a change-tracked table
with Structured Streaming.

Every job is expressed with DataFrames and Spark SQL so that Catalyst can push
filters and projections into the scans and pick the physical plan.
"""

__version__ = "0.1.0"
