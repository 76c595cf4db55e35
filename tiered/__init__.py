"""tiered: layered (bronze / silver / gold) data processing on Apache Spark.

Raw CSV exports land in a directory; ``tiered`` turns each file into a typed
bronze Parquet table, cleans every bronze table into a silver table keyed on
``user_id`` / ``movie_id``, and builds gold reports (engagement, catalog,
search, recommendation, graph and model outputs) on top.  Every transform is
a plain function from DataFrames to a DataFrame, so jobs compose with
``DataFrame.transform`` and are planned by Catalyst as one query.
"""

__version__ = "0.1.0"
