"""JDBC reads, pushed-down counts and appends, against an embedded in-memory
Derby database that lives inside the test's own JVM."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparing import rows_of_spark
from tableml.sources import jdbc
from tableml.sources.tables import read_botnet, read_config

URL = "jdbc:derby:memory:tableml_test;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_and_read_back(spark, odd):
    existing = read_config(spark, odd)
    jdbc.append(existing, URL, "behavior_config", PROPS)
    stored = jdbc.read_table(spark, URL, "behavior_config", PROPS)
    assert Counter(rows_of_spark(stored)) == Counter(rows_of_spark(existing))
    # Made-up configuration rows for the test.
    batch = spark.createDataFrame([(6, 1, 1, 1, 4), (7, 2, 2, 2, 5)],
                                  "modifytime int, modifyuser bigint, isopenalert int, "
                                  "isopenevent int, id bigint")
    jdbc.append(batch, URL, "behavior_config", PROPS)
    after = jdbc.read_table(spark, URL, "behavior_config", PROPS,
                            partition_column="id", lower=0, upper=10_000, num_partitions=4)
    assert after.count() == existing.count() + 2
    assert after.where((F.col("id") == 4) & (F.col("modifytime") == 6)).count() >= 1


def test_count_computed_in_source(spark, odd):
    reports = read_botnet(spark, odd).select("id", "ip")
    jdbc.append(reports, URL, "kb_botnet", PROPS)
    got = jdbc.count_in_source(spark, URL, "kb_botnet", "ip", "n_ip", PROPS).collect()
    assert len(got) == 1
    assert got[0]["n_ip"] == reports.where(F.col("ip").isNotNull()).count()


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.read_table(spark, URL, "behavior_config", PROPS, partition_column="id")
