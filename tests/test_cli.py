"""Test the command-line interface."""

import pytest

from starmill.catalog import all_jobs
from starmill.cli import main
from starmill.mart.model import DIM_PRODUCT
from tests.helpers import collect_rows, write_table, write_tables
from tests.shop import SHOP_TABLES, SHOP_SALES, sales


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path / "source", **SHOP_TABLES)


def test_load_query_check_and_restore(spark, mart, tables, tmp_path, capsys):
    assert (
        main(
            [
                "load",
                mart.root,
                "--tables",
                tables,
                "--cutoff",
                "2012-01-01",
                "--no-csv",
            ]
        )
        == 0
    )
    assert sales(mart.latest()) == SHOP_SALES[2:]
    main(["load", mart.root, "--tables", tables, "--full-reload"])
    main(["status", mart.root])
    assert "Loaded 5 rows" in capsys.readouterr().out

    query = "SELECT year, sum(quantity) FROM fact_internet_sales NATURAL JOIN dim_date GROUP BY 1"
    main(["sql", mart.root, query, "--out", str(tmp_path / "answer")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (2011, 2),
        (2012, 3),
    ]
    totals_df = spark.sql(
        "SELECT channel, sum(total), sum(line_count) FROM sales_orders GROUP BY 1"
    )
    assert collect_rows(totals_df) == [("internet", 4, 3), ("reseller", 5, 2)]

    corrupted_draft = mart.draft()
    corrupted_draft.overwrite(DIM_PRODUCT, corrupted_draft.read(DIM_PRODUCT).limit(0))
    corrupted_draft.publish()
    assert main(["check", mart.root]) == 1
    main(["restore", mart.root, str(corrupted_draft.base.number)])
    assert main(["check", mart.root]) == 0


def test_extract_then_load_csv(mart, tables, tmp_path):
    main(["extract", str(tmp_path / "extracts"), "--tables", tables])
    main(["load-csv", mart.root, str(tmp_path / "extracts")])
    assert sales(mart.latest()) == SHOP_SALES


def test_custom_extract_accepts_column_types_and_free_form_times(
    spark, tables, tmp_path
):
    query = "SELECT '7.0' id, 'Yes' ok, '1.50' sum, '05MAR2012:10:00:00' a, '2012-03-05 10.30.00' b"
    type_args = "--integers id absent --flags ok --amounts sum --times a b --free-form-times".split()
    main(
        [
            "extract",
            str(tmp_path / "own"),
            "--tables",
            tables,
            "--query",
            query,
            *type_args,
        ]
    )
    (csv_path,) = (tmp_path / "own").glob("*.csv")
    assert (
        csv_path.read_text().splitlines()[1]
        == "7,t,1.5,2012-03-05 10:00:00,2012-03-05 10:30:00"
    )


def test_jobs_are_listed_and_run_by_name(spark, tables, capsys):
    main(["jobs"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.splitlines())
    main(["run", "top_products", "--tables", tables])
    assert "Bell" in capsys.readouterr().out


def test_feed_then_compact(mart, tables, tmp_path, capsys):
    write_table(
        tmp_path / "inbox" / "1.parquet", "order_headers", SHOP_TABLES["order_headers"]
    )
    main(["feed", mart.root, str(tmp_path / "inbox"), "--tables", tables])
    main(["compact", mart.root, "fact_reseller_sales", "--partitions", "2012"])
    assert sales(mart.latest()) == SHOP_SALES
    main(["unused", mart.root, "--keep", "1"])
    release_message, unused_dir = capsys.readouterr().out.splitlines()
    assert release_message == f"Release {mart.latest().number}"
    assert "fact_reseller_sales" in unused_dir


@pytest.mark.parametrize(
    "command, complaint",
    [("load", "--tables --database is required"), ("check", "no mart at")],
)
def test_invalid_usage_exits_with_error_message(mart, capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        main([command, mart.root])
    assert complaint in capsys.readouterr().err
