"""Results must not depend on how the input is split or how many shuffle partitions are used."""

from __future__ import annotations

from pyspark.sql import functions as F

from result_compare import as_multiset
from tallyspark.operators import arrivals, projection, reports, variance
from tallyspark.session import limit_tasks
from tallyspark.sources.feeds import Feeds


def test_results_independent_of_partitioning(spark, data_dir):
    fd = Feeds(spark, f"{data_dir}/odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, split in ((3, 1), (17, 11)):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            flash, actuals = fd.daily_flash.repartition(split), fd.daily_actuals.repartition(split)
            v = variance.daily_variance(flash, actuals, fd.locations)
            results.append((as_multiset(v.collect()),
                            as_multiset(reports.kpis_per_location(v).collect()),
                            as_multiset(arrivals.restated_facts(flash, actuals).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_larger_feeds_are_read_by_more_tasks(spark, work_dir):
    """Twelve files count as 48 MB at least, which a single task could take by Spark's own limit."""
    spark.range(1200).selectExpr("id", "'a' name", "'b' city").repartition(12).write.parquet(f"{work_dir}/locations.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert Feeds(spark, work_dir).locations.rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shuffles_of_feeds_are_cut_finely(spark, work_dir):
    """With two pieces, as many as the session has shuffle partitions, a piece would grow with the feed."""
    spark.range(1200).selectExpr("id", "'a' name", "'b' city").write.parquet(f"{work_dir}/locations.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        counted = Feeds(spark, work_dir).locations.groupBy("id").count()
        spark.conf.set(smallest, "1b")  # so that adaptive execution leaves the pieces as they are
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
        assert counted.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset(smallest)
        limit_tasks(spark)


def test_projected_days_are_dealt_over_tasks(spark):
    """All clubs come from one task, whose projected rows would otherwise stay in it."""
    clubs = "id location_id, 100.00BD base_revenue, 10 base_attendance, 0.1D drift"
    drivers = spark.range(0, 400, 1, 1).selectExpr(*clubs.split(", "))
    series = projection.trend_projection(drivers, "2026-03-01", 30)
    per_task = [row["count"] for row in series.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 * 30 and max(per_task) < 400 * 30 / 3
