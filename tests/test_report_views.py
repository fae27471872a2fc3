"""Generic report summaries, series and total rows agree with the report-specific ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle_compare import rows_of_spark
from marketlens.functions.exprs import half_even_ratio
from marketlens.operators import report_views, reports


def src():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_summary_and_series_agree(spark):
    summary = {r.metric: r.value for r in report_views.report_summary_df("sales_trend", reports.sales_trend(spark, src())).collect()}
    specific = reports.sales_trend_summary(spark, src()).first()
    assert summary["gmv"] == specific.gmv and summary["invoices"] == specific.invoices
    series = report_views.report_series_df("top_customers", reports.top_customers(spark, src())).select("position", "label", "value")
    specific = reports.top_customers_series(spark, src()).select("position", "label", "value")
    assert rows_of_spark(series.orderBy("position")) == rows_of_spark(specific.orderBy("position"))


def test_charts_of_groups_and_of_two_measures(spark):
    listings = reports.listing_price_comparison(spark, src())
    counts = sorted((-r["count"], r.supplier) for r in listings.groupBy("supplier").count().collect())[:10]
    chart = report_views.report_series_df("listing_price_comparison", listings).orderBy("position").collect()
    assert [(-r.value, r.label) for r in chart] == counts
    funnel = reports.lifecycle_funnel(spark, src())
    drawn = {(r.label, r.series): r.value for r in report_views.report_series_df("lifecycle_funnel", funnel).collect()}
    assert drawn == {(r.party_type, s): r[s] for r in funnel.collect() for s in ("registered", "productive")}


def test_total_row_matches_party_profitability_totals(spark):
    rows = reports.party_profitability(spark, src())
    net = F.col("commission") - F.col("referral_payout")
    generic = report_views.with_total_row(rows, "customer", ["invoice_count", "revenue", "commission", "referral_payout", "net_profit"],
                                          {"margin_pct": half_even_ratio(net, "revenue", 2, times=100)})
    specific = reports.party_profitability_totals(spark, src())
    assert sorted(rows_of_spark(generic), key=repr) == sorted(rows_of_spark(specific), key=repr)


def test_every_report_has_a_summary(spark):
    out = report_views.report_summary(spark, src())
    assert {r.report for r in out.select("report").distinct().collect()} == set(report_views.REPORTS)
    totals = report_views.visit_compliance_totals(spark, src()).where("sales_person = 'Total'").first()
    parts = reports.visit_compliance(spark, src()).agg(F.sum("planned").alias("p")).first()
    assert totals.planned == parts.p
