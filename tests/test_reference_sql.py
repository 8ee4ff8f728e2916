"""Every job with reference SQL returns exactly the rows the SQL states, on two inputs.

``sf0.001`` is a clean small scale; ``odd`` holds nulls, re-sent rows, repeated
keys and the other dirty cases the tables allow.
"""

import pytest

from compare import data_dir, diff, duck, rows_of_spark, rows_of_sql
from stockflow.plans import access, audit, catalog, integrity, planning, pricing, shop, stock, streams, upkeep

CASES = [
    (access.user_permissions, access.USER_PERMISSIONS_SQL),
    (access.active_users, access.ACTIVE_USERS_SQL),
    (access.users_without_permissions, access.USERS_WITHOUT_PERMISSIONS_SQL),
    (access.unauthorized_actions, access.UNAUTHORIZED_ACTIONS_SQL),
    (access.purge_deleted_roles, access.PURGE_DELETED_ROLES_SQL),
    (catalog.purge_deleted_categories, catalog.PURGE_DELETED_CATEGORIES_SQL),
    (catalog.category_tree, catalog.CATEGORY_TREE_SQL),
    (catalog.category_rollup, catalog.CATEGORY_ROLLUP_SQL),
    (catalog.match_categories, catalog.MATCH_CATEGORIES_SQL),
    (integrity.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    (integrity.check_lengths, integrity.CHECK_LENGTHS_SQL),
    (integrity.check_enum, integrity.CHECK_ENUM_SQL),
    (integrity.check_predicates, integrity.CHECK_PREDICATES_SQL),
    (integrity.check_primary_key, integrity.CHECK_PRIMARY_KEY_SQL),
    (integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (integrity.check_json, integrity.CHECK_JSON_SQL),
    (integrity.integrity_report, integrity.INTEGRITY_REPORT_SQL),
    (integrity.register_users, integrity.REGISTER_USERS_SQL),
    (integrity.load_tables, integrity.LOAD_TABLES_SQL),
    (stock.ingest_movements, stock.INGEST_MOVEMENTS_SQL),
    (stock.post_movements, stock.POST_MOVEMENTS_SQL),
    (stock.post_movements_strict, stock.POST_MOVEMENTS_STRICT_SQL),
    (stock.first_overdraft, stock.FIRST_OVERDRAFT_SQL),
    (stock.rebuild_stock_levels, stock.REBUILD_STOCK_LEVELS_SQL),
    (stock.completed_stock_levels, stock.COMPLETED_STOCK_LEVELS_SQL),
    (stock.refresh_stock_levels, stock.REFRESH_STOCK_LEVELS_SQL),
    (stock.running_balance, stock.RUNNING_BALANCE_SQL),
    (stock.balance_lookup, stock.BALANCE_LOOKUP_SQL),
    (stock.reconcile_stock, stock.RECONCILE_STOCK_SQL),
    (stock.stock_as_of, stock.STOCK_AS_OF_SQL),
    (stock.backdated_movements, stock.BACKDATED_MOVEMENTS_SQL),
    (stock.refusal_summary, stock.REFUSAL_SUMMARY_SQL),
    (stock.transfer_legs, stock.TRANSFER_LEGS_SQL),
    (stock.current_stock, stock.CURRENT_STOCK_SQL),
    (stock.low_stock_alerts, stock.LOW_STOCK_ALERTS_SQL),
    (stock.find_transfers, stock.FIND_TRANSFERS_SQL),
    (stock.find_movements, stock.FIND_MOVEMENTS_SQL),
    (stock.find_products, stock.FIND_PRODUCTS_SQL),
    (stock.warehouse_stock_value, stock.WAREHOUSE_STOCK_VALUE_SQL),
    (stock.transfer_backlog, stock.TRANSFER_BACKLOG_SQL),
    (stock.movement_daily_summary, stock.MOVEMENT_DAILY_SUMMARY_SQL),
    (stock.top_moving_products, stock.TOP_MOVING_PRODUCTS_SQL),
    (stock.dead_stock, stock.DEAD_STOCK_SQL),
    (stock.never_stocked_products, stock.NEVER_STOCKED_PRODUCTS_SQL),
    (audit.audit_as_of, audit.AUDIT_AS_OF_SQL),
    (stock.transfer_shortfalls, stock.TRANSFER_SHORTFALLS_SQL),
    (access.actions_by_inactive_users, access.ACTIONS_BY_INACTIVE_USERS_SQL),
    (audit.audit_activity_by_user, audit.AUDIT_ACTIVITY_BY_USER_SQL),
    (access.delete_permission, access.DELETE_PERMISSION_SQL),
    (stock.ingest_transfers, stock.INGEST_TRANSFERS_SQL),
    (stock.monthly_stock_statement, stock.MONTHLY_STOCK_STATEMENT_SQL),
    (shop.product_catalog, shop.PRODUCT_CATALOG_SQL),
    (shop.review_summary, shop.REVIEW_SUMMARY_SQL),
    (shop.wishlist_demand, shop.WISHLIST_DEMAND_SQL),
    (shop.also_wished_products, shop.ALSO_WISHED_PRODUCTS_SQL),
    (shop.customer_authorities, shop.CUSTOMER_AUTHORITIES_SQL),
    (pricing.fifo_sale_costs, pricing.FIFO_SALE_COSTS_SQL),
    (pricing.sale_list_prices, pricing.SALE_LIST_PRICES_SQL),
    (upkeep.out_of_stock_periods, upkeep.OUT_OF_STOCK_PERIODS_SQL),
    (upkeep.reconcile_transfers, upkeep.RECONCILE_TRANSFERS_SQL),
    (upkeep.purge_retired_records, upkeep.PURGE_RETIRED_RECORDS_SQL),
    (upkeep.merge_duplicate_products, upkeep.MERGE_DUPLICATE_PRODUCTS_SQL),
    (planning.abc_classes, planning.ABC_CLASSES_SQL),
    (shop.shop_integrity_report, shop.SHOP_INTEGRITY_REPORT_SQL),
    (catalog.insert_products, catalog.INSERT_PRODUCTS_SQL),
    (streams.stream_overdue_transfers, streams.OVERDUE_TRANSFERS_SQL),
    (streams.stream_ingest_movements, stock.INGEST_MOVEMENTS_SQL),
    (streams.stream_stock_levels, stock.REBUILD_STOCK_LEVELS_SQL),
    (streams.stream_post_movements, stock.POST_MOVEMENTS_SQL),
    (streams.stream_daily_movement_volume, stock.MOVEMENT_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    source = data_dir(folder)
    df = job(spark, source)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(source), sql, df.columns)
    assert got == want, diff(got, want)
