"""Test extraction: file formats, schema validation and the optional branch source."""

import pytest
from tallyhouse.plans.star import Star
from tallyhouse.sources.catalog import (
    CATALOG_TABLES,
    ParquetCatalog,
    SourceError,
    extract,
)
from tallyhouse.sources.readers import FileSource, RenamedSource, plain_name
from tallyhouse.sources.schemas import ESSENTIAL_SCHEMAS, MAIN_SCHEMAS, SOURCE_SCHEMAS
from tallyhouse.storage.csv_zone import write_csv
from tests.support import collect_sorted_rows


def override_source_tables(shop, tmp_path, **overrides) -> FileSource:
    """Return a FileSource for the shop dataset with the given tables overridden."""
    for name, df in overrides.items():
        df.write.parquet(str(tmp_path / name))
    return FileSource(shop, paths={name: str(tmp_path / name) for name in overrides})


def test_extracting_both_sources_returns_all_catalog_tables(spark, shop):
    extraction = extract(spark, FileSource(shop), FileSource(shop))
    assert (
        sorted(extraction.tables) == sorted(CATALOG_TABLES)
        and len(CATALOG_TABLES) == 13
    )
    assert extraction.branch_error is None


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("1L AS shipperid", "main_shippers lacks the column companyname"),
        ("'1' AS shipperid", "is string, not bigint"),
    ],
)
def test_main_table_schema_mismatch_raises_descriptive_error(
    spark, shop, tmp_path, columns, complaint
):
    with pytest.raises(SourceError, match=complaint):
        extract(
            spark,
            override_source_tables(
                shop, tmp_path, main_shippers=spark.sql(f"SELECT {columns}")
            ),
        )


def test_missing_main_table_error_includes_table_name(spark, shop, tmp_path):
    with pytest.raises(SourceError, match="main_products cannot be read"):
        extract(
            spark, FileSource(shop, paths={"main_products": str(tmp_path / "absent")})
        )


def test_corrupt_branch_table_skips_entire_branch_source(spark, shop, tmp_path):
    # This file is deliberately corrupted for the test.
    (tmp_path / "broken.parquet").write_text("not parquet")
    branch = FileSource(
        shop, paths={"branch_products": str(tmp_path / "broken.parquet")}
    )
    extraction = extract(spark, FileSource(shop), branch)
    assert sorted(extraction.tables) == sorted(MAIN_SCHEMAS)
    assert "branch_products" in extraction.branch_error
    star = Star(extraction.tables)
    assert star.fact.count() == 3
    assert collect_sorted_rows(
        star["DimCustomers"].select("CustomerKey", "CustomerNotes")
    ) == [("AAAAA", None), ("BBBBB", None)]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_other_formats_return_same_rows_as_parquet(spark, shop, tmp_path, file_format):
    orders_df = ParquetCatalog(spark, shop)["main_orders"]
    source = FileSource(str(tmp_path), file_format)
    if file_format == "csv":
        write_csv(orders_df, source.path("main_orders"))
    else:
        orders_df.write.save(source.path("main_orders"), file_format)
    tables = extract(
        spark, source, schemas={"main_orders": SOURCE_SCHEMAS["main_orders"]}
    ).tables
    assert collect_sorted_rows(tables["main_orders"]) == collect_sorted_rows(orders_df)


def test_column_names_are_normalized():
    names = ["OrderID", "ZIP/Postal Code", "E-mail Address", "list_price"]
    assert list(map(plain_name, names)) == [
        "orderid",
        "zip_postal_code",
        "email_address",
        "list_price",
    ]


def test_branch_with_custom_column_names_requires_mapping(spark, shop, tmp_path):
    mapping = {
        "Order ID": "orderid",
        "Product ID": "productid",
        "Unit Price": "unitprice",
    }
    lines_df = ParquetCatalog(spark, shop)["branch_order_details"].withColumnsRenamed(
        {b: a for a, b in mapping.items()}
    )
    contacts = dict.fromkeys(
        ["branch_customers", "branch_suppliers"], spark.sql("SELECT 5 ID")
    )
    source = override_source_tables(
        shop, tmp_path, branch_order_details=lines_df, **contacts
    )
    assert (
        "lacks the column orderid"
        in extract(spark, source, source, ESSENTIAL_SCHEMAS).branch_error
    )
    mapped = extract(
        spark,
        source,
        RenamedSource(source, {"branch_order_details": mapping}),
        ESSENTIAL_SCHEMAS,
    )
    assert collect_sorted_rows(Star(mapped.tables).fact) == collect_sorted_rows(
        Star(ParquetCatalog(spark, shop)).fact
    )
