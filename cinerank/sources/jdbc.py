"""Relational tables through JDBC: parallel reads and appends.

Connection settings are arguments, never constants; credentials belong in ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, view: str | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Load a table, in parallel when a numeric partition column and its bounds are given.

    With a partition column, Spark issues ``num_partitions`` range queries at once instead of
    one query on one task.  Filters on the result are pushed into those queries.  The table is
    also registered as a temporary view named ``view`` when one is given.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower/upper bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if view:
        df.createOrReplaceTempView(view)
    return df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                num_partitions: int | None = None, batch_size: int = 1000) -> None:
    """Append rows to a table.  ``num_partitions`` caps concurrent connections."""
    writer_df = df.coalesce(num_partitions) if num_partitions else df
    writer = (writer_df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
