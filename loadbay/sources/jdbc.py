"""Database tables read in parallel key ranges, with filters pushed to the database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    where: Column | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` as ``num_partitions`` ranges of ``partition_column``.

    The bounds come from one MIN/MAX query in the database.  Spark gives each range
    its own query, the first range also takes rows whose partition column is NULL,
    so every row is read exactly once whatever the number of ranges.  ``where`` is
    applied right after the scan, which Spark pushes into each range's query.
    A pushed filter follows the database's comparison rules; most databases ignore
    trailing blanks when comparing strings, so use ``exact_text`` for matches where
    blanks matter.
    """
    props = dict(properties or {})
    bounds_query = f"SELECT MIN({_quote(partition_column)}) AS lo, MAX({_quote(partition_column)}) AS hi FROM {table}"
    reader = spark.read.format("jdbc").option("url", url).options(**props)
    lo, hi = reader.option("query", bounds_query).load().collect()[0]
    if lo is None or lo == hi:
        frame = spark.read.format("jdbc").option("url", url).options(**props).option("dbtable", table).load()
    else:
        frame = (
            spark.read.format("jdbc")
            .option("url", url)
            .options(**props)
            .option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi))
            .option("numPartitions", str(max(1, int(num_partitions))))
            .load()
        )
    return frame.where(where) if where is not None else frame


def exact_text(column: str, value: str) -> Column:
    """``column = value`` with blanks significant.

    The prefix test is pushed to the database (as LIKE, which does not pad blanks)
    to cut the rows read; the length test is evaluated by Spark.  Together they
    hold exactly for ``value``.  A plain equality would be pushed and trusted, and
    the optimizer would fold any second test on the same column against it.
    """
    return F.col(column).startswith(value) & (F.length(F.col(column)) == F.lit(len(value)))
