"""Each query against an independently written DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from oracle_compare import assert_same_rows, duck
from marketlens.operators import booking, dashboards, finance, operations, reports
from marketlens.plans import order_to_cash

CASES = [
    ("platform_commission", finance.platform_commission, finance.PLATFORM_COMMISSION_SQL),
    ("referral_commission", finance.referral_commission, finance.REFERRAL_COMMISSION_SQL),
    ("commission_journal", finance.commission_journal, finance.COMMISSION_JOURNAL_SQL),
    ("referral_settlement", finance.referral_settlement, finance.REFERRAL_SETTLEMENT_SQL),
    ("referral_counters", finance.referral_counters, finance.REFERRAL_COUNTERS_SQL),
    ("gmv_commission_summary", reports.gmv_commission_summary, reports.GMV_COMMISSION_SUMMARY_SQL),
    ("sales_trend", reports.sales_trend, reports.SALES_TREND_SQL),
    ("sales_trend_weekly", lambda s, d: reports.sales_trend(s, d, period="Weekly"), reports.SALES_TREND_WEEKLY_SQL),
    ("sales_trend_summary", reports.sales_trend_summary, reports.SALES_TREND_SUMMARY_SQL),
    ("top_suppliers", reports.top_suppliers, reports.TOP_SUPPLIERS_SQL),
    ("territory_performance", reports.territory_performance, reports.TERRITORY_PERFORMANCE_SQL),
    ("item_wise_sales", reports.item_wise_sales, reports.ITEM_WISE_SALES_SQL),
    ("best_order_bookers", reports.best_order_bookers, reports.BEST_ORDER_BOOKERS_SQL),
    ("deal_profitability", reports.deal_profitability, reports.DEAL_PROFITABILITY_SQL),
    ("party_profitability", reports.party_profitability, reports.PARTY_PROFITABILITY_SQL),
    ("party_profitability_totals", reports.party_profitability_totals, reports.PARTY_PROFITABILITY_TOTALS_SQL),
    ("sku_profitability", reports.sku_profitability, reports.SKU_PROFITABILITY_SQL),
    ("supplier_profitability", reports.supplier_profitability, reports.SUPPLIER_PROFITABILITY_SQL),
    ("listing_price_comparison", reports.listing_price_comparison, reports.LISTING_PRICE_COMPARISON_SQL),
    ("referral_leaderboard", reports.referral_leaderboard, reports.REFERRAL_LEADERBOARD_SQL),
    ("visit_compliance", reports.visit_compliance, reports.VISIT_COMPLIANCE_SQL),
    ("lifecycle_funnel", reports.lifecycle_funnel, reports.LIFECYCLE_FUNNEL_SQL),
    ("activate_parties", operations.activate_parties, operations.ACTIVATE_PARTIES_SQL),
    ("trust_scores", operations.trust_scores, operations.TRUST_SCORES_SQL),
    ("overdue_days", operations.overdue_days, operations.OVERDUE_DAYS_SQL),
    ("ticket_sla", operations.ticket_sla, operations.TICKET_SLA_SQL),
    ("escalate_tickets", operations.escalate_tickets, operations.ESCALATE_TICKETS_SQL),
    ("mark_missed_visits", operations.mark_missed_visits, operations.MARK_MISSED_VISITS_SQL),
    ("keyed_update", operations.keyed_update, operations.KEYED_UPDATE_SQL),
    ("executive_cards", dashboards.executive_cards, dashboards.EXECUTIVE_CARDS_SQL),
    ("card_monthly_change", dashboards.card_monthly_change, dashboards.CARD_MONTHLY_CHANGE_SQL),
    ("gmv_trend", dashboards.gmv_trend, dashboards.GMV_TREND_SQL),
    ("order_volume_trend", dashboards.order_volume_trend, dashboards.ORDER_VOLUME_TREND_SQL),
    ("registration_trend", dashboards.registration_trend, dashboards.REGISTRATION_TREND_SQL),
    ("orders_by_status", dashboards.orders_by_status, dashboards.ORDERS_BY_STATUS_SQL),
    ("tickets_by_state", dashboards.tickets_by_state, dashboards.TICKETS_BY_STATE_SQL),
    ("status_boards", dashboards.status_boards, dashboards.STATUS_BOARDS_SQL),
    ("period_kpis", dashboards.period_kpis, dashboards.PERIOD_KPIS_SQL),
    ("daily_sales_trend", dashboards.daily_sales_trend, dashboards.DAILY_SALES_TREND_SQL),
    ("top_territories", dashboards.top_territories, dashboards.TOP_TERRITORIES_SQL),
    ("top_distributors", dashboards.top_distributors, dashboards.TOP_DISTRIBUTORS_SQL),
    ("recent_invoices", dashboards.recent_invoices, dashboards.RECENT_INVOICES_SQL),
    ("buyer_summary", dashboards.buyer_summary, dashboards.BUYER_SUMMARY_SQL),
    ("buyer_order_board", dashboards.buyer_order_board, dashboards.BUYER_ORDER_BOARD_SQL),
    ("buyer_monthly_trend", dashboards.buyer_monthly_trend, dashboards.BUYER_MONTHLY_TREND_SQL),
    ("seller_summary", dashboards.seller_summary, dashboards.SELLER_SUMMARY_SQL),
    ("recent_orders_per_party", dashboards.recent_orders_per_party, dashboards.RECENT_ORDERS_PER_PARTY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, source), duck(source), sql)


MORE_CASES = [
    ("top_customers", reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    ("top_customers_series", reports.top_customers_series, reports.TOP_CUSTOMERS_SERIES_SQL),
    ("append_request_log", booking.append_request_log, booking.REQUEST_LOG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_match_sql(spark, scale, name, query, sql):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, source), duck(source), sql)
