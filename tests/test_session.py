"""The session helper leaves the cluster's settings alone."""

from kestrel.session import build_session


def test_shuffle_partitions_are_the_clusters(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2000")
        assert build_session("local[4]").conf.get("spark.sql.shuffle.partitions") == "2000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
