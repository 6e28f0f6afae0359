"""Reference SQL (DuckDB dialect) for the dashboard queries of
``wattframe.plans.explain``, over the landed tables as views."""

from wattframe.plans.ingest_sql import SLOTS

EXPLAINED = """
shap_clean AS (
  SELECT forecast_id, feature,
    max(CASE WHEN isnan(shap_value) THEN NULL ELSE shap_value END) AS shap_value
  FROM forecast_shap GROUP BY forecast_id, feature
),
lists AS (
  SELECT forecast_id,
    list(struct_pack(feature := feature, shap_value := shap_value) ORDER BY feature) AS attributions
  FROM shap_clean GROUP BY forecast_id
),
explained AS (
  SELECT f.forecast_id, f.zone_code, f.issued_at, f.slot_ts, f.model, f.forecast_mw,
    f.base_value, coalesce(l.attributions, []) AS attributions
  FROM issued_forecasts f LEFT JOIN lists l USING (forecast_id)
)"""

EXPLAINED_FORECAST_TABLE = f"WITH {EXPLAINED} SELECT * FROM explained"

ROLLUP = f"""
{EXPLAINED},
levels AS (
  SELECT *, 'quarter_hour' AS level, slot_ts AS period_start FROM explained
  UNION ALL SELECT *, 'hourly', date_trunc('hour', slot_ts) FROM explained
  UNION ALL SELECT *, 'daily', date_trunc('day', slot_ts) FROM explained
),
fsum AS (
  SELECT zone_code, issued_at, level, CAST(period_start AS TIMESTAMP) AS period_start,
    sum(forecast_mw) AS forecast, CAST(count(*) AS INTEGER) AS n_slots
  FROM levels GROUP BY ALL
),
amean AS (
  SELECT zone_code, issued_at, level, CAST(period_start AS TIMESTAMP) AS period_start,
    a.feature AS feature, avg(a.shap_value) AS shap_value
  FROM (SELECT *, unnest(attributions) AS a FROM levels) GROUP BY ALL
),
alist AS (
  SELECT zone_code, issued_at, level, period_start,
    list(struct_pack(feature := feature, shap_value := shap_value) ORDER BY feature) AS attributions
  FROM amean GROUP BY ALL
),
rollup AS (
  SELECT f.*, coalesce(a.attributions, []) AS attributions
  FROM fsum f LEFT JOIN alist a USING (zone_code, issued_at, level, period_start)
)"""

EXPLANATION_ROLLUP = f"WITH {ROLLUP} SELECT * FROM rollup"

DRIVERS = f"""
{ROLLUP},
elems AS (
  SELECT zone_code, issued_at, level, period_start, a.feature AS feature,
    a.shap_value AS shap_value
  FROM (SELECT *, unnest(attributions) AS a FROM rollup)
  WHERE a.shap_value IS NOT NULL
),
drivers AS (
  SELECT * FROM (
    SELECT zone_code, issued_at, level, period_start, 'top' AS side,
      CAST(row_number() OVER (PARTITION BY zone_code, issued_at, level, period_start
        ORDER BY shap_value DESC, feature ASC) AS INTEGER) AS rank, feature, shap_value
    FROM elems
    UNION ALL
    SELECT zone_code, issued_at, level, period_start, 'bottom',
      CAST(row_number() OVER (PARTITION BY zone_code, issued_at, level, period_start
        ORDER BY shap_value ASC, feature ASC) AS INTEGER), feature, shap_value
    FROM elems) WHERE rank <= 3
)"""

TOP_DRIVERS = f"WITH {DRIVERS} SELECT * FROM drivers"


def _fmt(x: str) -> str:
    return f"format('{{:,.2f}}', CAST(round(round(CAST({x} AS DECIMAL(38, 9)), 6), 2) AS DOUBLE))"


ENTRY = ("feature || ' (' || CASE WHEN shap_value >= 0 THEN '+' ELSE '-' END || "
         + _fmt("abs(shap_value)") + " || ')'")

EXPLANATION_BRIEF = f"""
WITH {DRIVERS},
texts AS (
  SELECT zone_code, issued_at, level, period_start, side,
    string_agg({ENTRY}, ', ' ORDER BY rank) AS txt
  FROM drivers GROUP BY ALL
)
SELECT r.zone_code, r.issued_at, r.level, r.period_start,
  'Forecast ' || {_fmt('r.forecast')} || ' MW. Up: ' || coalesce(t.txt, 'none')
    || '. Down: ' || coalesce(b.txt, 'none') || '.' AS brief
FROM rollup r
LEFT JOIN texts t ON t.side = 'top' AND t.zone_code = r.zone_code
  AND t.issued_at = r.issued_at AND t.level = r.level AND t.period_start = r.period_start
LEFT JOIN texts b ON b.side = 'bottom' AND b.zone_code = r.zone_code
  AND b.issued_at = r.issued_at AND b.level = r.level AND b.period_start = r.period_start
"""

EXPLANATION_ADDITIVITY_CHECK = f"""
WITH {EXPLAINED},
s AS (
  SELECT forecast_id, zone_code, forecast_mw, base_value,
    CAST(len(attributions) AS INTEGER) AS n_features,
    CAST(len(list_filter(attributions, lambda x: x.shap_value IS NULL)) AS INTEGER) AS n_null,
    coalesce(list_sum(list_transform(list_filter(attributions, lambda x: x.shap_value IS NOT NULL),
                                     lambda x: x.shap_value)), 0.0) AS sum_shap
  FROM explained
)
SELECT forecast_id, zone_code, n_features, n_null, sum_shap,
  forecast_mw - base_value - sum_shap AS residual,
  n_features > 0 AND n_null = 0 AND abs(forecast_mw - base_value - sum_shap) <= 0.01 AS ok
FROM s
"""

FEATURE_ATTRIBUTION_SUMMARY = f"""
WITH {EXPLAINED},
e AS (
  SELECT zone_code, a.feature AS feature, a.shap_value AS v
  FROM (SELECT zone_code, unnest(attributions) AS a FROM explained)
  WHERE a.shap_value IS NOT NULL
),
per AS (
  SELECT zone_code, feature, count(*) AS n, avg(abs(v)) AS mean_abs, avg(v) AS mean_signed
  FROM e GROUP BY ALL
)
SELECT zone_code, feature, n, mean_abs, mean_signed,
  CASE WHEN sum(mean_abs) OVER (PARTITION BY zone_code) = 0 THEN NULL
       ELSE mean_abs / sum(mean_abs) OVER (PARTITION BY zone_code) END AS share,
  CAST(row_number() OVER (PARTITION BY zone_code ORDER BY mean_abs DESC, feature) AS INTEGER)
    AS rank
FROM per
"""

PERIOD_LOOKUP = """
SELECT 'quarter_hour' AS level, forecast_id, zone_code, issued_at, slot_ts, forecast_mw
FROM issued_forecasts
WHERE slot_ts >= TIMESTAMP '2024-01-23 10:15:00' AND slot_ts < TIMESTAMP '2024-01-23 10:30:00'
UNION ALL
SELECT 'hourly', forecast_id, zone_code, issued_at, slot_ts, forecast_mw FROM issued_forecasts
WHERE slot_ts >= TIMESTAMP '2024-01-23 10:00:00' AND slot_ts < TIMESTAMP '2024-01-23 11:00:00'
UNION ALL
SELECT 'daily', forecast_id, zone_code, issued_at, slot_ts, forecast_mw FROM issued_forecasts
WHERE slot_ts >= TIMESTAMP '2024-01-23 00:00:00' AND slot_ts < TIMESTAMP '2024-01-24 00:00:00'
"""

DASHBOARD_PERIOD_EXPLAIN = f"""
WITH {ROLLUP},
latest AS (SELECT zone_code, max(issued_at) AS issued_at FROM issued_forecasts GROUP BY zone_code),
picked AS (
  SELECT r.* FROM rollup r JOIN latest l USING (zone_code, issued_at)
  WHERE r.level = 'daily' AND r.period_start = TIMESTAMP '2024-01-23 00:00:00'
),
el AS (
  SELECT zone_code, a.feature AS feature, a.shap_value AS v
  FROM (SELECT zone_code, unnest(attributions) AS a FROM picked) WHERE a.shap_value IS NOT NULL
),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY zone_code ORDER BY v DESC, feature) AS rt,
    row_number() OVER (PARTITION BY zone_code ORDER BY v ASC, feature) AS rb
  FROM el
),
tops AS (
  SELECT zone_code,
    list(feature ORDER BY rt) FILTER (WHERE rt <= 3) AS top,
    list(feature ORDER BY rb) FILTER (WHERE rb <= 3) AS bottom,
    string_agg(feature || ' (' || CASE WHEN v >= 0 THEN '+' ELSE '-' END || {_fmt('abs(v)')} || ')', ', '
      ORDER BY rt) FILTER (WHERE rt <= 3) AS ttxt,
    string_agg(feature || ' (' || CASE WHEN v >= 0 THEN '+' ELSE '-' END || {_fmt('abs(v)')} || ')', ', '
      ORDER BY rb) FILTER (WHERE rb <= 3) AS btxt
  FROM rk GROUP BY zone_code
)
SELECT p.zone_code, p.issued_at, p.period_start, p.forecast, p.n_slots,
  coalesce(t.top, []) AS top, coalesce(t.bottom, []) AS bottom,
  'Forecast ' || {_fmt('p.forecast')} || ' MW. Up: ' || coalesce(t.ttxt, 'none')
    || '. Down: ' || coalesce(t.btxt, 'none') || '.' AS brief
FROM picked p LEFT JOIN tops t USING (zone_code)
"""

FORECAST_ACCURACY_MONITOR = f"""
WITH {SLOTS},
act AS (
  SELECT e.zone_code, s.slot_local, e.actual_load AS actual
  FROM energy e JOIN slots s USING (zone_code, ts) WHERE NOT s.repeated
),
m AS (
  SELECT f.*, a.actual,
    coalesce(a.actual IS NOT NULL AND NOT isnan(a.actual) AND NOT isinf(a.actual), false) AS matched
  FROM issued_forecasts f LEFT JOIN act a ON a.zone_code = f.zone_code AND a.slot_local = f.slot_ts
)
SELECT zone_code, issued_at, model, count(*) AS n_slots, count(*) FILTER (WHERE matched) AS n_matched,
  CASE WHEN sum(actual) FILTER (WHERE matched) = 0 THEN NULL ELSE
    sum(abs(forecast_mw - actual)) FILTER (WHERE matched) / sum(actual) FILTER (WHERE matched) END AS wape,
  CASE WHEN sum(actual) FILTER (WHERE matched) = 0 THEN NULL ELSE
    sum(forecast_mw - actual) FILTER (WHERE matched) / sum(actual) FILTER (WHERE matched) END AS bias
FROM m GROUP BY ALL
"""

QUERIES = {
    "explained_forecast_table": EXPLAINED_FORECAST_TABLE,
    "explanation_rollup": EXPLANATION_ROLLUP,
    "top_drivers": TOP_DRIVERS,
    "explanation_brief": EXPLANATION_BRIEF,
    "explanation_additivity_check": EXPLANATION_ADDITIVITY_CHECK,
    "feature_attribution_summary": FEATURE_ATTRIBUTION_SUMMARY,
    "period_lookup": PERIOD_LOOKUP,
    "dashboard_period_explain": DASHBOARD_PERIOD_EXPLAIN,
    "forecast_accuracy_monitor": FORECAST_ACCURACY_MONITOR,
}
