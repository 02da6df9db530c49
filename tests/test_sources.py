"""Reading the raw CSV extracts: exact round trips and refused rows."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest

from nextcart.plans import labelling
from nextcart.sources.tables import PRODUCTS_SCHEMA, read_csv_table


def _rows(df):
    return sorted(
        tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False, name=None)
    )


def test_catalogue_csv_round_trips_exactly(spark, scratch, data_root):
    catalogue = pd.read_parquet(os.path.join(data_root, "odd", "products.parquet"))
    # Made up for the test: names with doubled quotes, commas and leading spaces.
    extra = pd.DataFrame(
        {
            "product_id": [10_000_001, 10_000_002, 10_000_003],
            "product_name": ['Pan 9", round', '"Sea" salt, coarse', "  spaced  name "],
            "aisle_id": [1, None, 3],
            "department_id": [None, 2, 3],
        }
    )
    expected = pd.concat([catalogue, extra], ignore_index=True)
    expected["aisle_id"] = expected["aisle_id"].astype("Int32")
    expected["department_id"] = expected["department_id"].astype("Int32")
    folder = os.path.join(scratch, "csv-catalogue")
    os.makedirs(folder)
    expected.to_csv(os.path.join(folder, "products.csv"), index=False)

    got = read_csv_table(spark, folder, PRODUCTS_SCHEMA)
    assert got.schema == PRODUCTS_SCHEMA
    assert _rows(got.toPandas()) == _rows(expected)


def test_malformed_csv_row_fails_the_read(spark, scratch):
    folder = os.path.join(scratch, "csv-bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "products.csv"), "w") as f:
        # Made up: the second row has text in the integer aisle column.
        f.write("product_id,product_name,aisle_id,department_id\n1,Milk,3,4\n2,Bread,not-a-number,4\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder, PRODUCTS_SCHEMA).collect()


def test_padded_tags_and_missing_arrival_times(spark):
    """Made-up deliveries: tags padded with tabs and newlines, and rows that never got an arrival time."""
    from datetime import datetime

    from nextcart.sources.ingest import latest_orders
    from nextcart.sources.tables import ORDERS_SCHEMA

    rows = [
        (1, 7, "\tprior\n", 1, 0, 9, None, None),
        (2, 7, " TEST\r\n", 2, 1, 9, 3.0, None),
        (2, 7, "train", 2, 1, 9, 4.0, datetime(2025, 1, 1)),
    ]
    got = latest_orders(spark.createDataFrame(rows, ORDERS_SCHEMA)).select("order_id", "eval_set").collect()
    assert sorted(map(tuple, got)) == [(1, "prior"), (2, "train")]


def _write_csv(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(columns)
        writer.writerows(rows)


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    """Made-up extracts: columns in unusual order, a column too many, and names that are hard to read back."""
    folder = tmp_path_factory.mktemp("extracts")
    names = ['Tea, "green"\nloose ', "NA", "", "  Öl\\", 'ends with "', "a\r\nb\rc", "null", '","']
    _write_csv(
        folder / "orders.csv",
        ["user_id", "eval_set", "note", "order_id", "order_number", "days_since_prior_order", "order_hour_of_day", "order_dow"],
        [(7, " PRIOR\n", "late,\nbut fine", 1, 1, "", 9, 0), (7, "train", "", 2, 2, 4.5, 10, 3), (7, " PRIOR\n", "late,\nbut fine", 1, 1, "", 9, 0)],
    )
    lines = [(product, 1, product, 0) for product in range(1, 9)]
    _write_csv(folder / "order_products__prior.csv", ["product_id", "order_id", "add_to_cart_order", "reordered"], [*lines, lines[0], (99, 1, 9, 0), (1, 5, 1, 0)])
    _write_csv(folder / "order_products__train.csv", ["order_id", "product_id", "add_to_cart_order", "reordered"], [(2, 3, 1, 1)])
    _write_csv(folder / "products.csv", ["department_id", "product_name", "product_id", "aisle_id"], [("", name, i, 4) for i, name in enumerate(names, 1)])
    _write_csv(folder / "aisles.csv", ["aisle", "aisle_id"], [("teas", 4)])
    _write_csv(folder / "departments.csv", ["department_id", "department"], [(1, "drinks")])
    return str(folder), names


def test_samples_from_csv(spark, extracts):
    got = sorted(tuple(r) for r in labelling.build_labelled_samples(spark, extracts[0]).collect())
    assert got == [(7, i, int(i == 3)) for i in range(1, 9)]


def test_missing_columns_are_named(spark, scratch):
    path = os.path.join(scratch, "short.csv")
    _write_csv(path, ["product_id", "aisle_id"], [(1, 2)])
    with pytest.raises(ValueError, match="product_name, department_id"):
        read_csv_table(spark, path, PRODUCTS_SCHEMA)
