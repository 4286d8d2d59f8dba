"""Ad hoc SQL queries against the star schema."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.star import StarTables

QUARTERLY_SALES_PER_SHIPPER = """
    SELECT /*+ BROADCAST(d) */ d.Year, d.Quarter, s.ShipperKey, s.ShipperCompanyName,
           count(*) AS TotalLines,
           count(DISTINCT f.OrderID) AS TotalOrders,
           CAST(sum(f.SalesAmount) AS double) AS TotalSales
    FROM FactSales f
    JOIN DimDate d ON d.DateKey = f.ShippedDateKey
    JOIN DimShippers s ON s.ShipperKey = f.ShipperID
    GROUP BY d.Year, d.Quarter, s.ShipperKey, s.ShipperCompanyName
"""


def run_sql(
    spark: SparkSession,
    star: StarTables,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the tables as temporary views under their warehouse names and run a Spark SQL statement.

    ``parameters`` are bound to named markers such as ``:year``. The views remain in the session afterwards.
    """
    for name, table in star.items():
        table.createOrReplaceTempView(name)
    return spark.sql(statement, dict(parameters or {}))
