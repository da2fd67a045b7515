"""Model jobs on pyspark.ml: classifiers, clusterings and recommenders."""
