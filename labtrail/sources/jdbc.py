"""Database stage tables over JDBC.

``jdbc_overwrite`` replaces a table, so running a stage twice leaves the same
rows; ``jdbc_scan`` reads a whole table, in parallel when a numeric partition
column with bounds is given. Spark splits ``[lower, upper)`` into
``num_partitions`` strides and the first and last stride are open-ended, so
rows outside the bounds are still read, each exactly once.

Connection details (URL, user, password, driver class) are passed in by the
caller; nothing is read from global settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   truncate: bool = False, batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df``.

    With ``truncate`` the table definition is kept and only emptied; otherwise
    it is dropped and created again from the DataFrame schema.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if truncate:
        props["truncate"] = "true"
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              push_down_predicate: bool = True) -> DataFrame:
    """Read the whole table; with ``column`` and bounds, in ``num_partitions``
    parallel range queries instead of one."""
    props = dict(properties or {})
    if not push_down_predicate:
        props["pushDownPredicate"] = "false"
    if column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
