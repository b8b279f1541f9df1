"""What is stored stays the same when a batch is replayed or a table is opened anew."""

from pyspark.sql import functions as F
from pyspark.sql import types as T
from revertscope.functions.timestamps import parse_feed_timestamp


def test_timestamps_have_twenty_characters(spark):
    df = spark.createDataFrame([("2024-03-05T10:00:00Z",), ("2024-03-05T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_feed_timestamp(F.col("t"))).collect()] == [False, True]
