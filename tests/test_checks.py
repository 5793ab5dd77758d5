"""Constraint checks find exactly the planted faults, and nothing on valid rows."""

from __future__ import annotations

from martlake.operators import checks
from tests.rows import d, raw_set, ts


def test_clean_rows_pass_every_check(spark):
    tables = raw_set(spark)
    assert checks.check_primary_keys(tables).count() == 0
    assert checks.check_unique_emails(tables).count() == 0
    assert checks.check_not_nulls(tables).count() == 0
    assert checks.check_foreign_keys(tables).count() == 0
    assert checks.check_all_type_bounds(tables).count() == 0


def test_planted_faults_are_reported(spark):
    # Made-up customers and orders with deliberately planted faults.
    tables = raw_set(
        spark,
        customers=[(1, "Asha Rao", "asha.1@example.com", "Mumbai", d("2023-01-05"), "new"),
                   (1, "Asha Rao", "asha.1@example.com", "Delhi", d("2023-01-05"), "new"),   # id and email twice
                   (None, "No Id", "noid@example.com", None, None, None),                   # NULL id
                   (2, "Ravi Iyer", "ASHA.1@example.com", "Delhi", d("2024-02-01"), None)],  # case differs: valid
        order_headers=[(10, 1, 1, None, "POS", "cash", 0.0),                      # NULL order_date
                       (11, 2, 99, ts("2025-06-28 00:00:00"), "POS", "card", 0.0),  # unknown store
                       (12, 2, None, ts("2025-06-28 00:00:00"), "Online", "card", 0.0),  # NULL store: valid
                       (13, 2, None, ts("2025-06-28 00:00:00"), "x" * 51, "card", 0.0)],  # channel too long
        products=[(1, "Laptop", "Electronics", 800.0), (2, "Mouse", "Electronics", 100_000_000.0)],
        order_items=[(100, 10, 1, -2), (101, 11, 2, 1)],                         # negative quantity: valid
        shipments=[(500, 11, 0, 3), (501, 11, 1, 2)],                            # two shipments: valid
    )
    pk = {(r["table_name"], r["key_value"]): r["n_rows"] for r in checks.check_primary_keys(tables).collect()}
    assert pk == {("customers", 1): 2, ("customers", None): 1}
    emails = {r["email"]: r["n_rows"] for r in checks.check_unique_emails(tables).collect()}
    assert emails == {"asha.1@example.com": 2}
    nulls = {(r["table_name"], r["column_name"]): r["n_rows"] for r in checks.check_not_nulls(tables).collect()}
    assert nulls == {("customers", "customer_id"): 1, ("order_headers", "order_date"): 1}
    fks = {(r["table_name"], r["column_name"], r["value"]): r["n_rows"]
           for r in checks.check_foreign_keys(tables).collect()}
    assert fks == {("order_headers", "store_id", 99): 1}
    bounds = {(r["table_name"], r["column_name"], r["row_id"]): r["n_rows"]
              for r in checks.check_all_type_bounds(tables).collect()}
    assert bounds == {("order_headers", "channel", 13): 1, ("products", "price", 2): 1}


def test_bad_row_flags_count_rows_not_rules(spark):
    tables = raw_set(
        spark,
        order_headers=[(10, 1, 99, None, "x" * 51, "cash", 0.0),   # three rules broken by one row
                       (11, 2, None, ts("2025-06-28 00:00:00"), "Online", "card", 0.0)])
    flagged = checks.flag_bad_rows(tables)
    assert flagged["order_headers"].filter("_bad").count() == 1
    assert flagged["customers"].filter("_bad").count() == 0


def test_star_constraints_find_planted_faults(spark):
    from martlake.operators.star_checks import check_star_schema
    from martlake.schemas import STAR_SPECS

    tables = {n: spark.createDataFrame([], s.schema) for n, s in STAR_SPECS.items()}
    tables["dim_stores"] = spark.createDataFrame([(1, "x" * 256, None, None, None), (1, "y", None, None, None), (None, None, None, None, None)],
                                                 STAR_SPECS["dim_stores"].schema)
    tables["sales_fact"] = spark.createDataFrame([(1, None, None, 7, None, 1, 1, None, None), (2, 1, 20250101, None, 1, 2, 1, None, None)],
                                                 STAR_SPECS["sales_fact"].schema)
    found = {(r.table_name, r.column_name, r.rule): r.violations for r in check_star_schema(tables).collect()}
    assert len(found) == 45
    assert {k: v for k, v in found.items() if v} == {
        ("dim_stores", "store_id", "primary_key"): 3, ("dim_stores", "store_name", "max_length"): 1,
        ("sales_fact", "order_id", "not_null"): 1, ("sales_fact", "date_id", "not_null"): 1, ("sales_fact", "customer_id", "not_null"): 1,
        ("sales_fact", "product_id", "not_null"): 1, ("sales_fact", "date_id", "foreign_key"): 1,
        ("sales_fact", "customer_id", "foreign_key"): 1, ("sales_fact", "product_id", "foreign_key"): 1, ("sales_fact", "store_id", "foreign_key"): 1}


def test_marking_bad_rows_does_not_shuffle_whole_tables(spark):
    # Order 10 names an unknown store; its row is found without dealing all orders by their keys.
    tables = raw_set(spark, order_headers=[(10, 1, 99, ts("2025-06-01 09:00:00"), "POS", "cash", 0.0),
                                            (11, 2, None, ts("2025-06-28 00:00:00"), "Online", "card", 0.0)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        flagged = checks.flag_bad_rows(tables)
        plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in flagged.values()]
        assert not [p for p in plans if "hashpartitioning" in p]
        assert [r.order_id for r in flagged["order_headers"].filter("_bad").collect()] == [10]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
