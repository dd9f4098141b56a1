"""Hand-checked results on small tables built here.

All rows below are made up for the tests: three customers, two stores, two
products, with a half-cent tie, a year boundary, an exact duplicate, a leap
day, a null cost, an unknown product and an unknown customer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.keys import error_key
from salesmart.operators import checks, marts, validate
from salesmart.sources.tables import Dimensions

SALES = """\
1,10,tea,2023-12-30,7,10.00,1,10.00
1,10,tea,2023-12-31,7,10.01,1,10.01
1,20,jam,2024-01-01,8,4.50,4,18.00
2,20,jam,2024-01-15,8,6.00,2,12.00
2,20,jam,2024-01-15,8,6.00,2,12.00
3,10,tea,2024-02-29,7,8.00,3,24.00
3,10,tea,2024-02-29,7,8.00,1,
3,10,figs,2024-02-10,8,2.10,1,2.10
9,20,jam,2024-02-11,8,5.00,2,10.00"""

SALES_SCHEMA = (
    "id bigint, customer_id bigint, store_id bigint, product_name string, sales_date date, "
    "sales_person_id bigint, price decimal(10,2), quantity int, total_cost decimal(10,2)"
)


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for i, line in enumerate(SALES.splitlines(), 1):
        c, s, p, d, sp, pr, q, t = line.split(",")
        rows.append((i, int(c), int(s), p, dt.date.fromisoformat(d), int(sp), Decimal(pr),
                     int(q), Decimal(t) if t else None))
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    ts = dt.datetime(2023, 1, 1)
    dims = Dimensions(
        customers=spark.createDataFrame(
            [(1, "Ann", "a@x", ts), (2, "Bo", "b@x", ts), (3, "Cy", None, ts)],
            "id bigint, name string, email string, created_date timestamp"),
        stores=spark.createDataFrame(
            [(10, "North", "Hill", "Mo", ts), (20, "South", "Dale", None, ts)],
            "id bigint, name string, location string, store_manager_name string, "
            "created_date timestamp"),
        products=spark.createDataFrame(
            [(1, "tea", Decimal("9.00"), ts), (2, "jam", Decimal("5.00"), ts)],
            "id bigint, name string, price decimal(10,2), created_date timestamp"),
    )
    return sales, dims


def rows_of(df, *order):
    return [tuple(str(v) if isinstance(v, Decimal) else v for v in r)
            for r in df.orderBy(*order).collect()]


def test_customer_purchases(golden):
    sales, _ = golden
    assert rows_of(marts.customer_purchases(sales), "customer_id") == [
        (1, "38.01", "12.67", 3), (2, "24.00", "12.00", 2),
        (3, "26.10", "13.05", 3), (9, "10.00", "10.00", 1)]


def test_sales_commission_rounds_half_up(golden):
    sales, _ = golden
    assert rows_of(marts.sales_commission(sales), "sales_person_id") == [
        (7, "44.01", "2.20"), (8, "54.10", "2.71")]


def test_customer_monthly_purchases(golden):
    sales, _ = golden
    assert rows_of(marts.customer_monthly_purchases(sales), "customer_id", "purchase_month") == [
        (1, "2023-12", "20.01", 2, "10.01"), (1, "2024-01", "18.00", 1, "18.00"),
        (2, "2024-01", "24.00", 2, "12.00"), (3, "2024-02", "26.10", 3, "13.05"),
        (9, "2024-02", "10.00", 1, "10.00")]


def test_salesperson_monthly_sales(golden):
    sales, _ = golden
    assert rows_of(marts.salesperson_monthly_sales(sales), "sales_person_id", "sales_month") == [
        (7, "2023-12", "20.01", 2, "10.01"), (7, "2024-02", "24.00", 2, "24.00"),
        (8, "2024-01", "42.00", 3, "14.00"), (8, "2024-02", "12.10", 2, "6.05")]


def test_store_performance_over_enriched_sales(golden):
    sales, dims = golden
    assert rows_of(marts.store_performance(sales, dims), "store_id", "sales_month") == [
        (10, "2023-12", "20.01", 2, "10.01", 1), (10, "2024-02", "24.00", 2, "24.00", 1),
        (20, "2024-01", "42.00", 3, "14.00", 2)]


def test_product_performance_over_enriched_sales(golden):
    sales, dims = golden
    assert rows_of(marts.product_performance(sales, dims), "product_name", "sales_month") == [
        ("jam", "2024-01", "42.00", 8, 3, "5.50"), ("tea", "2023-12", "20.01", 2, 2, "10.01"),
        ("tea", "2024-02", "24.00", 4, 2, "8.00")]


def test_foreign_key_check_finds_one_customer_and_one_product(golden):
    sales, dims = golden
    found = rows_of(checks.foreign_key_check(sales, dims), "id")
    assert found == [(8, "product_name", "figs"), (9, "customer_id", "9")]


def test_duplicate_product_names_double_enriched_rows(spark, golden):
    sales, dims = golden
    twice = Dimensions(dims.customers, dims.stores, dims.products.unionByName(
        spark.createDataFrame([(3, "jam", Decimal("6.00"), dt.datetime(2023, 1, 1))],
                              dims.products.schema)))
    jam = marts.store_monthly_sales(sales, twice).where("store_id = 20").first()
    assert (jam["transaction_count"], str(jam["total_sales"])) == (6, "84.00")


def test_monthly_totals_add_up_to_lifetime(golden):
    sales, _ = golden
    out = marts.reconcile_customer_marts(
        marts.customer_purchases(sales), marts.customer_monthly_purchases(sales))
    assert out.where(~F.col("balanced")).count() == 0


# --- landing files ------------------------------------------------------------

HEADER = "customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost"
ROW = "1,10,tea,2024-01-02,7,10.00,1,10.00"

LANDING = {
    "good.csv": [HEADER, ROW],
    "with space.csv": [HEADER, ROW],
    "reordered.csv": [",".join(reversed(HEADER.split(","))), ",".join(reversed(ROW.split(",")))],
    "extra.csv": [HEADER + ",channel", ROW + ",web"],
    "missing.csv": [HEADER.replace("store_id,", ""), ROW.replace(",10,", ",", 1)],
    "cased.csv": [HEADER.replace("price", "Price"), ROW],
    "null_price.csv": [HEADER, "1,10,tea,2024-01-02,7,,1,10.00"],
    "na_product.csv": [HEADER, "1,10,NA,2024-01-02,7,10.00,1,10.00"],
    "text_quantity.csv": [HEADER, "1,10,tea,2024-01-02,7,10.00,1d,10.00"],
    "odd_values.csv": [HEADER, "1,10,tea,2024-13-01,7,-3,2.5,10.00"],
    "header_only.csv": [HEADER],
    "empty.csv": [],
    "notes.txt": ["free text"],
    "UPPER.CSV": [HEADER, ROW],
}

EXPECTED = {
    "good.csv": [],
    "with space.csv": [],
    "reordered.csv": [],
    "extra.csv": [],
    "missing.csv": ["Missing mandatory columns: ['store_id']"],
    "cased.csv": ["Missing mandatory columns: ['price']"],
    "null_price.csv": ["Column 'price' has 1 null values", "Invalid price values detected"],
    "na_product.csv": ["Column 'product_name' has 1 null values"],
    "text_quantity.csv": ["Invalid quantity values detected"],
    "odd_values.csv": [],
    "header_only.csv": [],
    "empty.csv": ["No columns to parse from file"],
}


@pytest.fixture(scope="module")
def landing_zone(spark):
    files, lines = [], []
    for name, content in LANDING.items():
        path = f"/landing/in/{name}"
        size = sum(len(x) + 1 for x in content)
        files.append((path, name, size, dt.datetime(2024, 1, 3)))
        lines += [(path, i, text) for i, text in enumerate(content, 1)]
    return (
        spark.createDataFrame(files, "path string, file_name string, size_bytes bigint, "
                                     "modified_at timestamp"),
        spark.createDataFrame(lines, "path string, line_number int, text string"),
    )


def test_each_landing_file_gets_its_verdict(landing_zone):
    files, lines = landing_zone
    got = {r["path"].rsplit("/", 1)[1]: r["errors"]
           for r in validate.csv_verdicts(files, lines).collect()}
    assert got == EXPECTED


def test_header_check_reports_missing_and_extra(landing_zone):
    files, lines = landing_zone
    report = {r["path"].rsplit("/", 1)[1]: (r["is_valid"], r["missing"], r["extra"])
              for r in validate.header_report(
                  validate.file_headers(validate.csv_objects(files), lines)).collect()}
    assert report["cased.csv"] == (False, ["price"], ["Price"])
    assert report["extra.csv"] == (True, [], ["channel"])
    assert report["empty.csv"] == (False, [], [])


def test_quarantine_reasons(landing_zone):
    files, lines = landing_zone
    manifest = {r["path"].rsplit("/", 1)[1]: (r["reason"], r["error_key"])
                for r in validate.quarantine_manifest(validate.csv_verdicts(files, lines)).collect()}
    assert manifest["missing.csv"] == ("schema", "errors/missing_ERROR_schema.csv")
    assert manifest["null_price.csv"] == ("nulls", "errors/null_price_ERROR_nulls.csv")
    assert manifest["text_quantity.csv"] == ("type", "errors/text_quantity_ERROR_type.csv")
    assert manifest["empty.csv"][0] == "schema"
    assert "good.csv" not in manifest


def test_error_keys(spark):
    df = spark.createDataFrame(
        [("day.csv", "schema"), ("day.v2.csv", "nulls"), ("day", "type"), ("day.csv", None),
         ("day.csv", "")], "name string, reason string")
    got = [r[0] for r in df.select(error_key(F.col("name"), F.col("reason"))).collect()]
    assert got == ["errors/day_ERROR_schema.csv", "errors/day.v2_ERROR_nulls.csv",
                   "errors/day_ERROR_type", "errors/day.csv", "errors/day.csv"]
