"""SQL equivalents of the :mod:`tiercast.queries.evaluation` queries that need no optimiser."""

from tiercast.queries.common_sql import (
    DENSE_NODES_CTE,
    PUBLISHED_FORECASTS_CTE,
    ROLLED_MODELS_CTE,
    CLEAN_SALES_CTE,
    table_date_range_expr,
)

_SCORED_FORECASTS = f"""{CLEAN_SALES_CTE}, {PUBLISHED_FORECASTS_CTE},
scored AS (
    SELECT published.*, (ds - last_ds)::INT AS horizon, coalesce(y, 0) AS y
    FROM published LEFT JOIN sold USING (shop_id, item_id, ds)
),
elapsed AS (SELECT * FROM scored WHERE ds <= (SELECT max(ds) FROM used))"""

BASELINE_BACKTEST = f"""
WITH {DENSE_NODES_CTE},
cases AS (
    SELECT unique_id, known, ys[known + j] AS y, unnest([1, 2, 3, 4]) AS preference,
        unnest(['naive', 'weekly', 'seasonal', 'mean']) AS method,
        unnest([
            ys[known], ys[known - 6 + (j - 1) % 7], ys[known - 30 + j],
            list_avg(ys[known - 29:known])
        ]) AS y_hat
    FROM (
        SELECT *, unnest(range(1, 31)) AS j
        FROM (SELECT *, unnest(generate_series(n - 30, 60, -30)) AS known FROM packed)
    )
),
scores AS (
    SELECT unique_id, method, preference, count(DISTINCT known)::INT AS folds,
        avg(abs(y - y_hat)) AS mae,
        mae <= min(mae) OVER (PARTITION BY unique_id) * (1 + 1e-9) AS is_close
    FROM cases GROUP BY unique_id, method, preference
)
SELECT unique_id, method, folds, mae,
    preference = min(preference) FILTER (is_close) OVER (PARTITION BY unique_id) AS is_best
FROM scores
"""

ETS_RESIDUAL_DIAGNOSTICS = f"""
WITH RECURSIVE {ROLLED_MODELS_CTE},
errors AS (
    SELECT unique_id, count(*)::INT AS n, avg(r) AS bias, sqrt(avg(r * r)) AS rmse,
        var_pop(r) AS spread, list(r ORDER BY days) AS rs
    FROM run SEMI JOIN rolled USING (unique_id) WHERE days > 0 GROUP BY ALL HAVING n > 7
),
lags AS (
    SELECT *, list_sum([(rs[i] - bias) * (rs[i + k] - bias) FOR i IN generate_series(1, n - k)])
        / (n * spread) AS correlation
    FROM (SELECT *, unnest(range(1, 8)) AS k FROM errors)
)
SELECT unique_id, n, bias, rmse,
    sum(n * (n + 2) * correlation ** 2 / (n - k)) FILTER (spread >= 1e-9) AS ljung_box
FROM lags GROUP BY ALL
"""

FORECAST_ACCURACY = f"""
WITH {_SCORED_FORECASTS},
cases AS (
    SELECT ['item', 'shop', '', 'total'][grouping(shop_id, item_id) + 1] AS level, horizon,
        sum(y_hat) - sum(y) AS hat, sum(y_rec) - sum(y) AS rec
    FROM elapsed WHERE isfinite(y_hat) GROUP BY run_at, ds, horizon, ROLLUP (shop_id, item_id)
)
SELECT level, horizon, count(*) AS cases, avg(abs(hat)) AS mae_hat, avg(abs(rec)) AS mae_rec,
    sqrt(avg(hat * hat)) AS rmse_hat, sqrt(avg(rec * rec)) AS rmse_rec, avg(rec) AS bias_rec
FROM cases GROUP BY ALL
"""

# The exact errors whose quantiles approx_error_quantiles estimates.
SORTED_ERRORS = f"""
WITH {_SCORED_FORECASTS}
SELECT horizon, list(y - y_rec ORDER BY y - y_rec) AS errors FROM elapsed GROUP BY ALL
"""

SCALED_FORECAST_ERRORS = f"""
WITH {_SCORED_FORECASTS},
errors AS (
    SELECT run_at, last_ds, shop_id, item_id, count(*)::INT AS days, avg(abs(y_rec - y)) AS mae,
        sqrt(avg((y_rec - y) ** 2)) AS rmse
    FROM elapsed WHERE ds >= (SELECT min(ds) FROM used) GROUP BY ALL
),
changes AS (
    SELECT shop_id, item_id, ds,
        coalesce(y, 0) - lag(coalesce(y, 0)) OVER (PARTITION BY shop_id, item_id ORDER BY ds)
            AS change
    FROM (SELECT *, {table_date_range_expr("used")} AS ds FROM (SELECT DISTINCT shop_id, item_id FROM errors))
    LEFT JOIN sold USING (shop_id, item_id, ds)
)
SELECT run_at, last_ds, shop_id, item_id, days,
    mae / nullif(avg(abs(change)) FILTER (ds <= last_ds), 0) AS mase,
    rmse / nullif(sqrt(avg(change ** 2) FILTER (ds <= last_ds)), 0) AS rmsse
FROM errors JOIN changes USING (shop_id, item_id)
GROUP BY run_at, last_ds, shop_id, item_id, days, mae, rmse
"""

MOST_BIASED_SERIES = f"""
WITH {_SCORED_FORECASTS},
pairs AS (
    SELECT shop_id, item_id, count(*)::INT AS days, sum(y_rec) AS y_rec, sum(y) AS y,
        round(sum(y_rec) - sum(y), 4) AS excess
    FROM elapsed SEMI JOIN newest USING (run_at, shop_id, item_id, ds) GROUP BY shop_id, item_id
)
SELECT shop_id,
    (row_number() OVER (PARTITION BY shop_id ORDER BY abs(excess) DESC, item_id))::INT AS place,
    item_id, days, y_rec, y, excess
FROM pairs QUALIFY place <= 10
"""

CONFORMAL_INTERVALS = f"""
WITH {_SCORED_FORECASTS},
calibrated AS (
    SELECT own.shop_id, own.item_id, own.ds, own.y_rec, count(past.y) AS n,
        list_sort(list(abs(past.y_rec - past.y)))[ceil(9 * (n + 1) / 10)::INT] AS width
    FROM (SELECT * FROM published QUALIFY run_at = max(run_at) OVER ()) AS own
    LEFT JOIN scored AS past ON past.shop_id = own.shop_id AND past.item_id = own.item_id
        AND past.run_at < own.run_at AND past.ds <= own.last_ds
    GROUP BY own.shop_id, own.item_id, own.ds, own.y_rec
)
SELECT shop_id, item_id, ds, y_rec, n, if(n >= 9, greatest(0, y_rec - width), NULL) AS lo,
    if(n >= 9, greatest(0, y_rec + width), NULL) AS hi
FROM calibrated
"""

MONTH_END_OUTLOOK = f"""
WITH {CLEAN_SALES_CTE}, {PUBLISHED_FORECASTS_CTE},
coming AS (
    SELECT shop_id, item_id, date_trunc('month', ds)::DATE AS month_start, cutoff,
        sum(y_rec) AS to_come, count(*)::INT AS forecast_days
    FROM (SELECT *, (SELECT max(last_ds) FROM forecast_archive) AS cutoff FROM newest)
    WHERE ds > cutoff GROUP BY ALL
),
so_far AS (
    SELECT coming.*, coalesce(sum(y) FILTER (ds BETWEEN month_start AND cutoff), 0) AS units
    FROM coming LEFT JOIN sold USING (shop_id, item_id) GROUP BY ALL
)
SELECT shop_id, item_id, month_start, units AS sold, to_come, forecast_days,
    units + to_come AS outlook,
    forecast_days = least(day(last_day(month_start)), last_day(month_start) - cutoff) AS is_whole
FROM so_far
"""

FORECAST_REVISIONS = f"""
WITH {PUBLISHED_FORECASTS_CTE},
compared AS (
    SELECT *, lag(y_rec) OVER (PARTITION BY shop_id, item_id, ds ORDER BY run_at) AS previous
    FROM published QUALIFY previous IS NOT NULL
)
SELECT run_at, shop_id, count(*) AS compared, sum(y_rec - previous) AS net_change,
    sum(abs(y_rec - previous)) AS abs_change, max(abs(y_rec - previous)) AS max_change,
    abs_change / nullif(sum(abs(previous)), 0) AS relative_change
FROM compared GROUP BY run_at, shop_id
"""
