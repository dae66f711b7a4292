from pyspark.sql import functions as F

from jobpulse.operators.explore import positions


def test_every_row_keeps_its_place_over_many_partitions(spark):
    n = 300_000
    rows = spark.range(n, numPartitions=23).select(
        "id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("score"), F.repeat(F.lit("x"), 40).alias("filler"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        found = positions(rows, [F.col("score").desc(), F.col("id").asc()])
        got = found.select("position", "id", "score").toPandas().sort_values("position")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = rows.select("id", "score").toPandas().sort_values(["score", "id"], ascending=[False, True])
    assert got.position.tolist() == list(range(1, n + 1))
    assert got.id.tolist() == want.id.tolist()
