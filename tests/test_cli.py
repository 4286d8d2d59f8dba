"""End-to-end CLI tests, from source tables to reports."""

from tallyhouse.cli import main


def test_refresh_load_report_and_query(spark, shop, tmp_path, capsys):
    clean_zone = str(tmp_path / "clean")
    warehouse = str(tmp_path / "warehouse")
    assert (
        main(["refresh", "--main", shop, "--branch", shop, "--clean-zone", clean_zone])
        == 0
    )
    assert main(["load", "--clean-zone", clean_zone, "--warehouse", warehouse]) == 0
    assert "warehouse  FactSales                5 rows" in capsys.readouterr().out
    for _ in range(2):
        assert (
            main(
                [
                    "reports",
                    "--warehouse",
                    warehouse,
                    "--output",
                    str(tmp_path / "pack"),
                ]
            )
            == 0
        )
    assert "January 2020" in capsys.readouterr().out
    assert [
        len(list(tmp_path.glob(f"pack/{subdir}/*")))
        for subdir in ("reports", "charts", "highlights")
    ] == [7, 7, 5]
    assert (
        spark.read.parquet(str(tmp_path / "pack/charts/monthly_sales_trend")).count()
        == 2
    )
    assert (
        main(
            ["sql", "--warehouse", warehouse, "SELECT sum(SalesAmount) FROM FactSales"]
        )
        == 0
    )
    assert "150.00000000" in capsys.readouterr().out


def test_runs_listed_query_by_name(spark, shop, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "Control totals over the whole fact." in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "fact_verification",
                "--sources",
                shop,
                "--output",
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "totals")).first().TotalRevenue == 150


def test_invalid_input_returns_nonzero_exit_code(spark, tmp_path):
    assert main(["refresh", "--main", str(tmp_path)]) == 1
    assert (
        main(
            [
                "reports",
                "--warehouse",
                str(tmp_path),
                "--output",
                str(tmp_path / "pack"),
            ]
        )
        == 1
    )
