"""costlake: load and analyse cloud billing data with Spark.

Paged cost API responses and CSV cost exports from many billing scopes become
typed DataFrames, daily and line-item cost tables partitioned by cost date,
and reports over them. Every job is a DataFrame plan; nothing is gathered on
the Spark driver except small metadata such as the list of touched dates.
"""

__version__ = "0.1.0"
