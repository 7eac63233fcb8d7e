-- uses: kpi_summary, fallback_metrics
SELECT revenue, units, stockout_risk_skus, capital_locked, baseline_wape, model_wape, improvement_pct
FROM kpi_summary, fallback_metrics
