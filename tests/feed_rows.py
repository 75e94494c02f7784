"""Raw feed tables that tests build from lines."""


def feed_df(spark, lines, source_file="20180101000000.c00.mentions.csv"):
    """A raw feed table from lines the test builds."""
    return spark.createDataFrame([(source_file, ln) for ln in lines], "source_file string, line string")
