"""Jobs paired with their reference SQL, for the oracle tests."""

from __future__ import annotations

from attar.operators import (backtests, baskets, customers, demand, features, inventory, kpis, ledger, maintenance, pricing,
                             profiling, reports, sales, trends)
from attar.plans import ingest, ledger as ledger_jobs, maintenance as edits, models, planning as plan_jobs
from attar.plans import preparation as prep, shop, streams
from attar.streaming import ledger_stream

JOBS_WITH_SQL = {
    "products_bought_together": (shop.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_retention": (shop.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    "customer_segments": (shop.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    "ingest_ledger_csv": (ingest.ingest_ledger_csv, ingest.LEDGER_CSV_SQL),
    "monthly_ledger_sales": (ledger_jobs.monthly_ledger_sales, ledger.MONTHLY_LEDGER_SALES_SQL),
    "payment_method_mix": (ledger_jobs.payment_method_mix, ledger.PAYMENT_METHOD_MIX_SQL),
    "customer_purchases": (shop.customer_purchases, sales.CUSTOMER_PURCHASES_SQL),
    "demand_forecast_backtest": (shop.demand_forecast_backtest, backtests.DEMAND_FORECAST_BACKTEST_SQL),
    "build_sales_fact": (shop.build_sales_fact, sales.SALES_FACT_SQL),
    "daily_sales": (ledger_jobs.daily_sales, ledger.DAILY_SALES_SQL),
    "product_sales_stats": (shop.product_sales_stats, demand.PRODUCT_SALES_STATS_SQL),
    "monthly_product_sales": (shop.monthly_product_sales, trends.MONTHLY_PRODUCT_SALES_SQL),
    "shipping_mode_distribution": (shop.shipping_mode_distribution, reports.SHIPPING_MODE_DISTRIBUTION_SQL),
    "monthly_order_trend": (shop.monthly_order_trend, reports.MONTHLY_ORDER_TREND_SQL),
    "order_type_patterns": (ledger_jobs.order_type_patterns, ledger.ORDER_TYPE_PATTERNS_SQL),
    "retail_vs_wholesale": (ledger_jobs.retail_vs_wholesale, ledger.RETAIL_VS_WHOLESALE_SQL),
    "trailing_active_days": (ledger_jobs.trailing_active_days, ledger.TRAILING_ACTIVE_DAYS_SQL),
    "profit_trend_slope": (ledger_jobs.profit_trend_slope, ledger.PROFIT_TREND_SLOPE_SQL),
    "profit_velocity": (ledger_jobs.profit_velocity, ledger.PROFIT_VELOCITY_SQL),
    "monthly_unit_slope": (shop.monthly_unit_slope, trends.MONTHLY_UNIT_SLOPE_SQL),
    "product_demand_forecast": (shop.product_demand_forecast, demand.PRODUCT_DEMAND_FORECAST_SQL),
    "restock_actions": (shop.restock_actions, demand.RESTOCK_ACTIONS_SQL),
    "category_demand": (shop.category_demand, demand.CATEGORY_DEMAND_SQL),
    "demand_summary": (shop.demand_summary, demand.DEMAND_SUMMARY_SQL),
    "product_trends": (shop.product_trends, trends.PRODUCT_TRENDS_SQL),
    "trend_summary": (shop.trend_summary, trends.TREND_SUMMARY_SQL),
    "inventory_recommendations": (shop.inventory_recommendations, inventory.INVENTORY_RECOMMENDATIONS_SQL),
    "recommendation_summary": (shop.recommendation_summary, inventory.RECOMMENDATION_SUMMARY_SQL),
    "profit_forecast_30d": (ledger_jobs.profit_forecast_30d, ledger.PROFIT_FORECAST_30D_SQL),
    "family_demand_forecast": (ledger_jobs.family_demand_forecast, ledger.FAMILY_DEMAND_FORECAST_SQL),
    "family_forecast_summary": (ledger_jobs.family_forecast_summary, ledger.FAMILY_FORECAST_SUMMARY_SQL),
    "clean_ledger": (prep.clean_ledger, profiling.CLEAN_LEDGER_SQL),
    "export_csv_snapshot": (ingest.export_csv_snapshot, ingest.EXPORT_CSV_SNAPSHOT_SQL),
    "star_integrity_report": (shop.star_integrity_report, reports.STAR_INTEGRITY_REPORT_SQL),
    "live_metrics_stream": (streams.live_metrics_stream, ledger_stream.LIVE_METRICS_STREAM_SQL),
    "priced_orders": (shop.priced_orders, sales.PRICED_ORDERS_SQL),
    "matched_sales": (shop.matched_sales, sales.MATCHED_SALES_SQL),
    "order_details": (shop.order_details, sales.ORDER_DETAILS_SQL),
    "sales_star": (shop.sales_star, sales.SALES_STAR_SQL),
    "catalog_sales": (shop.catalog_sales, sales.CATALOG_SALES_SQL),
    "business_metrics": (shop.business_metrics, kpis.BUSINESS_METRICS_SQL),
    "ledger_metrics": (ledger_jobs.ledger_metrics, ledger.LEDGER_METRICS_SQL),
    "dashboard_insights": (shop.dashboard_insights, kpis.DASHBOARD_INSIGHTS_SQL),
    "inventory_overview": (shop.inventory_overview, kpis.INVENTORY_OVERVIEW_SQL),
    "profitability_features": (shop.profitability_features, kpis.PROFITABILITY_FEATURES_SQL),
    "insert_products": (edits.insert_products, maintenance.INSERT_PRODUCTS_SQL),
    "insert_customers": (edits.insert_customers, maintenance.INSERT_CUSTOMERS_SQL),
    "update_products": (edits.update_products, maintenance.UPDATE_PRODUCTS_SQL),
    "delete_products": (edits.delete_products, maintenance.DELETE_PRODUCTS_SQL),
    "update_customers": (edits.update_customers, maintenance.UPDATE_CUSTOMERS_SQL),
    "delete_customers": (edits.delete_customers, maintenance.DELETE_CUSTOMERS_SQL),
    "product_lookup": (shop.product_lookup, sales.PRODUCT_LOOKUP_SQL),
    "low_stock_products": (shop.low_stock_products, sales.LOW_STOCK_PRODUCTS_SQL),
    "family_lines": (ledger_jobs.family_lines, ledger.FAMILY_LINES_SQL),
    "recent_sales": (shop.recent_sales, sales.RECENT_SALES_SQL),
    "product_forecast_report": (ingest.product_forecast_report, demand.PRODUCT_FORECAST_REPORT_SQL),
    "price_quotes": (plan_jobs.price_quotes, pricing.PRICE_QUOTES_SQL),
    "training_frame": (prep.training_frame, features.TRAINING_FRAME_SQL),
    "regional_monthly_metrics": (shop.regional_monthly_metrics, kpis.REGIONAL_MONTHLY_METRICS_SQL),
    "column_profile": (prep.column_profile, profiling.COLUMN_PROFILE_SQL),
    "fill_constants": (prep.fill_constants, profiling.FILL_CONSTANTS_SQL),
    "impute_medians": (prep.impute_medians, profiling.IMPUTE_MEDIANS_SQL),
    "impute_shipping_cost": (prep.impute_shipping_cost, profiling.IMPUTE_SHIPPING_COST_SQL),
    "duplicate_rows": (prep.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    "correlation_matrix": (prep.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    "iqr_outliers": (prep.iqr_outliers, profiling.IQR_OUTLIERS_SQL),
    "target_correlations": (prep.target_correlations, profiling.TARGET_CORRELATIONS_SQL),
    "target_dispersion": (prep.target_dispersion, profiling.TARGET_DISPERSION_SQL),
    "standardize_features": (prep.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    "one_hot_features": (prep.one_hot_features, features.ONE_HOT_FEATURES_SQL),
    "daily_sales_stream": (streams.daily_sales_stream, ledger.DAILY_SALES_SQL),
    "product_units_stream": (streams.product_units_stream, ledger_stream.PRODUCT_UNITS_STREAM_SQL),
    "top_products": (shop.top_products, reports.TOP_PRODUCTS_SQL),
    "bottom_products": (shop.bottom_products, reports.BOTTOM_PRODUCTS_SQL),
    "top_cities": (shop.top_cities, reports.TOP_CITIES_SQL),
    "recent_orders": (shop.recent_orders, reports.RECENT_ORDERS_SQL),
    "top_demand_products": (shop.top_demand_products, demand.TOP_DEMAND_PRODUCTS_SQL),
    "trend_leaderboards": (shop.trend_leaderboards, trends.TREND_LEADERBOARDS_SQL),
    "top_recommendations": (shop.top_recommendations, inventory.TOP_RECOMMENDATIONS_SQL),
    "top_families": (ledger_jobs.top_families, ledger.TOP_FAMILIES_SQL),
    "sales_report": (shop.sales_report, reports.SALES_REPORT_SQL),
    "dashboard_snapshot": (ingest.dashboard_snapshot, kpis.DASHBOARD_SNAPSHOT_SQL),
    "ledger_dashboard_insights": (ledger_jobs.ledger_dashboard_insights, ledger.LEDGER_DASHBOARD_INSIGHTS_SQL),
    "ledger_report_summary": (ledger_jobs.ledger_report_summary, ledger.LEDGER_REPORT_SUMMARY_SQL),
    "profit_forecast_by_order_type": (ledger_jobs.profit_forecast_by_order_type,
                                      ledger.PROFIT_FORECAST_BY_ORDER_TYPE_SQL),
}
