"""Only a side of measured size is broadcast."""

from strata.operators.joins import join_small, size_of


def test_broadcast_depends_on_measured_bytes(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(50).selectExpr("id", "id as other")
        small = spark.createDataFrame([(1, "x" * 1000), (2, None)], "id bigint, `a.b` string")
        assert size_of(small) == 1002 + 4 * 16 and size_of(small.limit(0)) == 0
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        within, beyond = join_small(big, small, "id"), join_small(big, small, "id", max_bytes=1000)
        assert "BroadcastHashJoin" in plan(within) and "Broadcast" not in plan(beyond)
        assert sorted(within.collect()) == sorted(beyond.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
