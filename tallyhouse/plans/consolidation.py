"""Consolidation of the tables shared by the main and branch order systems."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import find_first_column, union_all
from tallyhouse.operators.consolidate import (
    SOURCE_RANK,
    consolidate,
    compute_consolidation_counts,
    deduplicate_by_key,
    union_with_source_rank,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.schemas import BRANCH, MAIN

LINE_KEY = ("orderid", "productid")
LINE_PRECEDENCE = ("enteredat", "unitprice", "quantity", "discount")

# Candidate column names for the branch's customer key, most specific first.
CUSTOMER_KEY_CANDIDATES = ("customerid", "customer_id", "id")


@dataclass(frozen=True)
class SharedTable:
    """A table present in both sources. Rows are deduplicated by ``keys``, or all kept if there are no keys."""

    main: str
    branch: str
    keys: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()


# Columns are matched strictly by name. The branch keys its customers, products and suppliers on ``id``, so
# those rows all get a null key and are deduplicated to a single row. See ``dimensions.add_branch_members``.
SHARED_TABLES = {
    "Orders": SharedTable("main_orders", "branch_orders"),
    "OrderDetails": SharedTable(
        "main_order_details",
        "branch_order_details",
        LINE_KEY,
        (*LINE_PRECEDENCE, "line_status"),
    ),
    "Customers": SharedTable(
        "main_customers", "branch_customers", ("customerid",), ("id",)
    ),
    "Products": SharedTable(
        "main_products", "branch_products", ("productid",), ("id",)
    ),
    "Suppliers": SharedTable(
        "main_suppliers", "branch_suppliers", ("supplierid",), ("id",)
    ),
}


def union_shared_table(tables: Catalog, name: str) -> DataFrame:
    """Union a shared table from both sources, tagging each row with its source rank."""
    spec = SHARED_TABLES[name]
    return union_with_source_rank(tables[spec.main], tables.get(spec.branch))


def consolidate_shared_table(
    tables: Catalog, name: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Consolidate a shared table, or return the main table unchanged if there is no branch table.

    Pass precomputed ``hot_keys`` to skip hot key detection on the order lines.
    """
    if name in tables:
        return tables[name]
    spec = SHARED_TABLES[name]
    main = tables[spec.main]
    branch = tables.get(spec.branch)
    if branch is None or not spec.keys:
        return union_with_source_rank(main, branch).drop(SOURCE_RANK)
    precedence = [
        column for column in spec.precedence if column in main.columns + branch.columns
    ]
    if hot_keys is None and spec.keys == LINE_KEY:
        # Hot key detection costs a lightweight scan but avoids sorting the largest table.
        hot_keys = HotKeys.find("orderid", union_with_source_rank(main, branch))
    return consolidate(main, branch, spec.keys, precedence or None, hot_keys)


def audit_consolidation(tables: Catalog) -> DataFrame:
    """Count the input rows per source, rows kept and duplicates removed for each shared table."""
    return union_all(
        compute_consolidation_counts(
            tables[spec.main], tables.get(spec.branch), spec.keys
        ).select(F.lit(name).alias("table_name"), "*")
        for name, spec in SHARED_TABLES.items()
    )


def source_name_column() -> Column:
    """Return a ``source`` column that maps each row's source rank to the source name."""
    return F.when(F.col(SOURCE_RANK) == 0, MAIN).otherwise(BRANCH).alias("source")


def deduplicate_lines(
    lines: DataFrame, hot_keys: HotKeys | None = None, key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Deduplicate unioned lines by order and product, preferring main over branch, then the earliest entry."""
    precedence = [column for column in LINE_PRECEDENCE if column in lines.columns]
    return deduplicate_by_key(lines, key, [SOURCE_RANK, *precedence], hot_keys)


def current_headers(headers: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Deduplicate unioned headers by order, preferring main over branch, then the latest entry."""
    return deduplicate_by_key(
        headers, ["orderid"], [F.asc(SOURCE_RANK), F.desc("enteredat")], hot_keys
    )


def get_current_orders(headers: DataFrame) -> DataFrame:
    """Return ``current_headers`` with each order's ``source`` and ``header_rows`` count.

    A single aggregation selects the header and counts rows, reducing frequently re-sent orders before the shuffle.
    """
    value_columns = [
        column for column in headers.columns if column not in ("orderid", SOURCE_RANK)
    ]
    current_header = F.max_by(
        F.struct(*value_columns, SOURCE_RANK),
        F.struct(-F.col(SOURCE_RANK), "enteredat"),
    )
    orders = headers.groupBy("orderid").agg(
        current_header.alias("winner"), F.count("*").alias("header_rows")
    )
    flattened = orders.select("orderid", "winner.*", "header_rows")
    return flattened.select(
        "orderid", *value_columns, source_name_column(), "header_rows"
    )


def extract_customer_notes(customers: DataFrame) -> DataFrame | None:
    """Return the non-null notes of branch customers, or None if the table has no notes column.

    The key is included as ``CustomerID`` if a candidate key column is present. Empty strings are kept.
    """
    if "notes" not in customers.columns:
        return None
    key = find_first_column(customers, CUSTOMER_KEY_CANDIDATES)
    key_columns = [F.col(key).alias("CustomerID")] if key else []
    return customers.filter("notes IS NOT NULL").select(
        *key_columns, F.col("notes").alias("Notes")
    )
