"""larder: Spark jobs for a recipe site's customer, place, order and clickstream data.

Every report is a plain function from DataFrames to a DataFrame, built only from
Spark SQL expressions so Catalyst can prune, push down and plan it. The job
functions in :mod:`larder.plans` read the input tables from a folder of Parquet
files, run a report, and (where the report is a maintained table) write it to the
shared output folder named by the session.
"""

__version__ = "0.1.0"
