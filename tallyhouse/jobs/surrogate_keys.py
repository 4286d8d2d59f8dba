"""Surrogate keys that are stable across loads and prevent id collisions between the two order systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import conform_to_schema, ensure_columns, union_all
from tallyhouse.operators.consolidate import deduplicate_by_key
from tallyhouse.operators.lookup import look_up
from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.plans.consolidation import source_name_column
from tallyhouse.plans.schemas import FACT
from tallyhouse.plans.star import Star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.schemas import BRANCH, MAIN
from tallyhouse.storage.tables import VersionedTable

UNKNOWN_KEY = 0

# Maps dimension -> source system -> (member table, id column, name column).
DIMENSION_SOURCES = {
    "customer": {
        MAIN: ("main_customers", "customerid", "companyname"),
        BRANCH: ("branch_customers", "id", "company"),
    },
    "supplier": {
        MAIN: ("main_suppliers", "supplierid", "companyname"),
        BRANCH: ("branch_suppliers", "id", "company"),
    },
    "product": {
        MAIN: ("main_products", "productid", "productname"),
        BRANCH: ("branch_products", "id", "product_name"),
    },
}

_MEMBER_KEY_COLUMNS = ["source", "natural_key"]
_SCHEMA = "source string, natural_key string, surrogate_key bigint, name string"


class SurrogateKeyWarehouse:
    """Three dimensions with surrogate keys, and the one-header-per-order fact table that references them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._dimensions = {
            name: VersionedTable(spark, root, f"Keyed{name.title()}s", _SCHEMA)
            for name in DIMENSION_SOURCES
        }
        self._fact = VersionedTable(spark, root, f"{FACT}_Keyed")

    def dimension(self, name: str) -> DataFrame:
        """Return every member ever loaded into the dimension, plus the unknown member."""
        return self._dimensions[name].read()

    def fact(self) -> DataFrame:
        """Return the fact table with its ``customer_key``, ``supplier_key`` and ``product_key``."""
        return self._fact.read()

    def load(self, sources: Catalog) -> None:
        """Assign sequential surrogate keys to new members and overwrite the fact table.

        Members are never deleted and dimensions are committed first, so readers never see an orphaned key.
        Keys are added to headers and lines before they are joined, so the wide fact rows are never shuffled.
        """
        run_in_parallel(
            self._spark,
            lambda name: self._load_dimension(name, sources),
            DIMENSION_SOURCES,
        )
        star = Star(sources)
        suppliers = self.dimension("supplier").filter(F.col("source") == MAIN)
        product_suppliers = sources["main_products"].selectExpr(
            "productid", "string(supplierid) AS natural_key"
        )
        product_suppliers = adaptive_skew_join(
            product_suppliers, suppliers, ["natural_key"]
        )
        products = (
            self.dimension("product")
            .join(_extract_members("product", sources), _MEMBER_KEY_COLUMNS, "semi")
            .selectExpr(
                "bigint(natural_key) AS ProductID", "surrogate_key AS product_key"
            )
            .join(
                product_suppliers.selectExpr(
                    "productid", "surrogate_key AS supplier_key"
                ),
                "ProductID",
                "left",
            )
        )
        customers = self.dimension("customer").selectExpr(
            "source AS header_source",
            "natural_key AS CustomerID",
            "surrogate_key AS customer_key",
        )
        headers = star.headers.withColumn("header_source", source_name_column())
        headers = adaptive_skew_join(
            headers, customers, ["header_source", "CustomerID"], "left"
        )
        lines = look_up(star.raw_lines, products, ["ProductID"], "left")
        keys = [f"{name}_key" for name in DIMENSION_SOURCES]
        keyed_fact = star.current_fact_from(
            lines, headers, keep=["header_source", *keys]
        ).fillna(UNKNOWN_KEY, keys)
        self._fact.replace(keyed_fact.select(*keys, *keyed_fact.drop(*keys).columns))

    def usage(self) -> DataFrame:
        """Return each member of each ``dimension`` with the number of ``fact_rows`` that reference it."""
        stack_args = ", ".join(f"'{name}', {name}_key" for name in DIMENSION_SOURCES)
        keys = self.fact().selectExpr(
            f"stack({len(DIMENSION_SOURCES)}, {stack_args}) AS (dimension, surrogate_key)"
        )
        counts = keys.groupBy(keys.columns).agg(F.count("*").alias("fact_rows"))
        return (
            self.members().join(counts, keys.columns, "left").fillna({"fact_rows": 0})
        )

    def members(self) -> DataFrame:
        """Union the three dimensions, tagging each row with its ``dimension`` name."""
        return union_all(
            self.dimension(name).withColumn("dimension", F.lit(name))
            for name in DIMENSION_SOURCES
        )

    def _load_dimension(self, name: str, sources: Catalog) -> None:
        table = self._dimensions[name]
        incoming = _extract_members(name, sources)
        stored = table.read()
        if not table.version().number:
            unknown_member = self._spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1).toDF(
                "surrogate_key"
            )
            stored = conform_to_schema(ensure_columns(unknown_member, _SCHEMA), _SCHEMA)
        max_key = stored.agg(F.max("surrogate_key")).first()[0]
        new_members = add_row_numbers(
            incoming.join(stored, _MEMBER_KEY_COLUMNS, "anti"),
            _MEMBER_KEY_COLUMNS,
            "number",
        )
        new_members = new_members.withColumn("surrogate_key", F.col("number") + max_key)
        existing_members = stored.join(
            incoming.withColumnRenamed("name", "new_name"), _MEMBER_KEY_COLUMNS, "left"
        )
        existing_members = existing_members.withColumn(
            "name", F.coalesce("new_name", "name")
        )
        table.replace(
            conform_to_schema(existing_members, _SCHEMA).union(
                conform_to_schema(new_members, _SCHEMA)
            )
        )


def _extract_members(dimension: str, sources: Catalog) -> DataFrame:
    """Extract deduplicated members. Product ids are shared across systems, so main's products take precedence."""
    members = union_all(
        sources[table].selectExpr(
            f"'{source}' AS source", f"string({key}) AS natural_key", f"{name} AS name"
        )
        for source, (table, key, name) in DIMENSION_SOURCES[dimension].items()
        if table in sources
    )
    dedup_keys = ["natural_key"] if dimension == "product" else _MEMBER_KEY_COLUMNS
    return deduplicate_by_key(
        members.dropna(subset=["natural_key"]),
        dedup_keys,
        [F.col("source") != MAIN, "name"],
    )
