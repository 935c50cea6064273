"""Statements of the serving load (the load itself needs a SQL database)."""

from orderlake.schemas import GOLD_TABLES
from orderlake.sources import serving


def test_serving_tables_cover_gold_with_fixed_types():
    assert set(serving.SERVING_DDL) == set(GOLD_TABLES)
    ddl = serving.create_statement("country_summary")
    assert ddl == ('CREATE TABLE "country_summary" ("country_code" VARCHAR(10), "total_orders" INT, '
                   '"total_revenue" FLOAT, "avg_order_value" FLOAT)')
    assert '"order_date" DATE' in serving.create_statement("daily_revenue")
    assert '"product_category" VARCHAR(100)' in serving.create_statement("category_summary")


def test_refresh_is_delete_then_cast_insert():
    delete, insert = serving.swap_statements("payment_summary", "payment_summary_staging")
    assert delete == 'DELETE FROM "payment_summary"'
    assert insert.startswith('INSERT INTO "payment_summary" ("payment_method", "total_orders"')
    # A cast to VARCHAR(100) would cut a longer key short instead of failing.
    assert 'CAST("payment_method" AS VARCHAR(32672))' in insert and 'CAST("total_orders" AS INT)' in insert
    assert insert.endswith('FROM "payment_summary_staging"')


def test_serving_columns_match_gold_tables(spark, tables_root):
    from orderlake.operators import gold, silver
    from orderlake.sources import tables

    sil = silver.silver_orders(tables.order_docs(spark, f"{tables_root}/sf0.001"))
    tables_by_name = gold.split_gold(gold.stacked_rollup(sil))
    for name, cols in serving.SERVING_DDL.items():
        assert tables_by_name[name].columns == [c for c, _ in cols]
