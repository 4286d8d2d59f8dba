"""Lazy query plans that build the star schema from a source catalog."""

from collections.abc import Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.skew import HOT_KEY_MIN_ROWS, HotKeys, matching
from tallyhouse.plans import consolidation, dimensions, fact
from tallyhouse.plans.consolidation import consolidate_shared_table
from tallyhouse.plans.schemas import FACT
from tallyhouse.sources.catalog import Catalog, LazyTables, ParquetCatalog
from tallyhouse.sources.schemas import MAIN_SCHEMAS, ORDER_TABLES
from tallyhouse.storage.scratch import materialize

# Dimension and fact tables keyed by table name: a ``Star``, or the tables read from a warehouse.
StarTables = Mapping[str, DataFrame]


class Star(LazyTables):
    """The seven warehouse tables, keyed by name, and their intermediate DataFrames. Each is planned on first use.

    ``hot_rows`` is the minimum join output size (lines x headers) at which an order is split across tasks.
    """

    def __init__(self, sources: Catalog, hot_rows: int = HOT_KEY_MIN_ROWS) -> None:
        self.sources = sources
        self._hot_rows = hot_rows
        self._merges_lines = (
            "branch_order_details" in sources and "OrderDetails" not in sources
        )
        builders = {
            "DimDate": lambda: dimensions.build_dim_date(self.headers),
            "DimCustomers": lambda: dimensions.build_dim_customers(
                consolidate_shared_table(sources, "Customers")
            ),
            "DimProducts": lambda: dimensions.build_dim_products(
                consolidate_shared_table(sources, "Products"),
                sources["main_categories"],
            ),
            "DimEmployees": lambda: dimensions.build_dim_employees(
                sources["main_employees"]
            ),
            "DimShippers": lambda: dimensions.build_dim_shippers(
                sources["main_shippers"]
            ),
            "DimSuppliers": lambda: dimensions.build_dim_suppliers(
                consolidate_shared_table(sources, "Suppliers")
            ),
            FACT: lambda: self.fact,
        }
        super().__init__(builders)

    @cached_property
    def headers(self) -> DataFrame:
        """All order headers from both sources."""
        return consolidation.union_shared_table(self.sources, "Orders")

    @cached_property
    def current_headers(self) -> DataFrame:
        """The headers deduplicated to one per order."""
        return consolidation.current_headers(self.headers)

    @cached_property
    def raw_lines(self) -> DataFrame:
        """All order lines from both sources, or the consolidated lines if the catalog provides them."""
        if "OrderDetails" in self.sources:
            return self.sources["OrderDetails"]
        return consolidation.union_shared_table(self.sources, "OrderDetails")

    @cached_property
    def lines(self) -> DataFrame:
        """The order lines that feed the fact table, before the header join."""
        if not self._merges_lines:
            return self.raw_lines
        hot_keys = HotKeys.find("orderid", self.raw_lines, min_rows=self._hot_rows)
        return consolidation.deduplicate_lines(self.raw_lines, hot_keys)

    @cached_property
    def hot_orders(self) -> HotKeys:
        """Orders whose join output (lines x headers) is too large for one task. Detection runs a lightweight job."""
        if isinstance(self.sources, MaterializedLinesCatalog):
            return self.sources.hot_orders(self._hot_rows)
        return HotKeys.of_join(
            "orderid", self.raw_lines, self.headers, min_rows=self._hot_rows
        )

    @cached_property
    def fact(self) -> DataFrame:
        """FactSales with one row per line and matching header, so re-sent headers duplicate their lines."""
        return fact.build_fact_sales(
            self.raw_lines, self.headers, self.hot_orders, self._merges_lines
        )

    @cached_property
    def current_fact(self) -> DataFrame:
        """The fact table with one header per order, so each line is counted once."""
        return self.current_fact_from(self.raw_lines, self.headers)

    @cached_property
    def sourced_fact(self) -> DataFrame:
        """``current_fact`` plus ``header_source``, since a ``CustomerID`` is only meaningful within its source."""
        headers = self.headers.withColumn(
            "header_source", consolidation.source_name_column()
        )
        return self.current_fact_from(self.raw_lines, headers, keep=["header_source"])

    def current_fact_from(
        self, lines: DataFrame, headers: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Build ``current_fact``, appending the ``keep`` columns that were added to ``raw_lines`` or ``headers``."""
        hot_keys = self.hot_orders
        deduplicated_headers = consolidation.current_headers(
            headers, hot_keys if hot_keys.needs_many_tasks(headers) else None
        )
        return fact.build_fact_sales(
            lines, deduplicated_headers, hot_keys, self._merges_lines, keep
        )

    def fact_of(self, order_ids: DataFrame) -> DataFrame:
        """Build the FactSales rows for the given ``orderid`` values only, including null if listed."""
        lines, headers = (
            matching(df, order_ids) for df in (self.raw_lines, self.headers)
        )
        return fact.build_fact_sales(
            lines, headers, self.hot_orders, self._merges_lines
        )


class MaterializedLinesCatalog(LazyTables):
    """A catalog that adds ``OrderDetails``: the consolidated lines, materialized on first use and then reused.

    Consolidation only removes lines, so the ``hot_orders`` detected for it are also valid for the header join.
    """

    def __init__(self, sources: Catalog) -> None:
        def materialize_lines() -> DataFrame:
            return materialize(
                consolidate_shared_table(
                    sources, "OrderDetails", self.hot_orders(HOT_KEY_MIN_ROWS)
                )
            )

        self.hot_orders = cache(lambda hot_rows: Star(sources, hot_rows).hot_orders)
        super().__init__(
            {name: partial(sources.get, name) for name in sources}
            | {"OrderDetails": materialize_lines}
        )


def build_mapped_star(
    sources: Catalog,
    mappings: Mapping[str, Mapping[str, str]] = dimensions.BRANCH_COLUMNS,
) -> StarTables:
    """Build the star schema, adding branch-only members to the dimensions named in ``mappings``."""
    star = Star(sources)
    main_star = Star(
        LazyTables({name: partial(sources.get, name) for name in MAIN_SCHEMAS})
    )

    def build_table(name: str) -> DataFrame:
        if name in mappings and dimensions.BRANCH_TABLES[name] in sources:
            branch_members = dimensions.map_to_dimension(
                name, sources[dimensions.BRANCH_TABLES[name]], mappings[name]
            )
            return dimensions.add_branch_members(main_star[name], branch_members).drop(
                "source"
            )
        return star[name]

    return LazyTables({name: partial(build_table, name) for name in star})


def corrected_star(
    sources: Catalog,
    mappings: Mapping[str, Mapping[str, str]] = dimensions.BRANCH_COLUMNS,
) -> StarTables:
    """Build the star schema, correcting for duplicate headers and missing branch dimension members.

    The fact table uses one header per order, so no line is double-counted. The dimensions come from
    ``build_mapped_star``, so sales for branch-only members appear in the reports.
    """
    mapped_star = build_mapped_star(sources, mappings)
    return LazyTables(
        {name: partial(mapped_star.get, name) for name in mapped_star}
        | {FACT: lambda: Star(sources).current_fact}
    )


def open_star(spark: SparkSession, source_dir: str) -> Star:
    """Return the star schema for a directory of Parquet extracts, exactly as a refresh would load it."""
    return Star(ParquetCatalog(spark, source_dir))


def open_star_for_joins(spark: SparkSession, source_dir: str) -> Star:
    """Return a star schema for queries that only join the fact table to dimensions.

    The branch contributes only a single null-key row to a dimension, which no fact row can match. Omitting
    it avoids a shuffle of each dimension.
    """
    return Star(ParquetCatalog(spark, source_dir, (*MAIN_SCHEMAS, *ORDER_TABLES)))
