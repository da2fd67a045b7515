"""tableml: batch analytics and machine learning on tables, built on PySpark.

The library reads raw tables (ratings, a movie catalogue, an XML post dump,
network connection records, land cells, wholesale customers, labelled
vectors, a configuration log, a botnet address feed and recommendation
requests), validates and cleans them, answers relational questions about
them, trains and evaluates classifiers, clusterings and recommenders, and
keeps streaming tables current.  Every entry point takes and returns Spark
DataFrames, so the work runs distributed on whatever cluster the session
points at.
"""

from tableml.session import build_session, table_path, work_dir

__all__ = ["build_session", "table_path", "work_dir"]
