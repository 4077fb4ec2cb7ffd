from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_rows_equal
from wardline.llm.shuffles import salted_join, with_group_aggregate


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(9_000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 2, numPartitions=1).selectExpr(
        "id AS key", "id AS found"
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", col("id"), "left").selectExpr(
        "id", "coalesce(found, id)"
    )
    aggregated_df = with_group_aggregate(
        skewed_df, "key", "top", F.max, col("id"), col("id")
    ).select("id", "top")
    for result_df, hot_key_value in ((joined_df, -1), (aggregated_df, 8_997)):
        rows = result_df.withColumn("task", spark_partition_id()).collect()
        assert_rows_equal(
            [row[:2] for row in rows],
            [(i, i if i % 3 else hot_key_value) for i in range(9_000)],
        )
        assert (
            max(
                sum(row[2] == partition_id for row in rows)
                for partition_id in range(32)
            )
            < 900
        )
