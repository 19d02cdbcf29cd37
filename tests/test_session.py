from terrafoot.session import spread


def test_work_stays_spread_above_a_shuffle_by_the_same_key(spark):
    counted = spark.range(100).withColumnRenamed("id", "k").groupBy("k").count()
    assert spread(counted, "k").rdd.getNumPartitions() > 8
