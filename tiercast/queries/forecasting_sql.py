"""SQL equivalents of the :mod:`tiercast.queries.forecasting` queries that need no optimiser."""

from tiercast.queries.common_sql import (
    DENSE_NODES_CTE,
    LATEST_MODELS_CTE,
    NONNEGATIVE_LEAVES_CTE,
    NUMBER_PATTERN,
    SPLIT_ID_COLUMNS,
    CLEAN_SALES_CTE,
    latest_forecasts_cte,
)

_IS_LEAF = f"regexp_full_match(unique_id, 'Total/{NUMBER_PATTERN}/{NUMBER_PATTERN}')"


def _point_forecasts_cte(origin: str) -> str:
    """Build the ``points`` CTE: each model's 30 daily forecasts after the date expression ``origin``."""
    return f"""{LATEST_MODELS_CTE},
points AS (
    SELECT unique_id, last_ds + step AS ds, step,
        level_state + CASE trend_type
            WHEN 'N' THEN 0
            WHEN 'A' THEN step * trend_state
            WHEN 'Ad' THEN list_sum([phi ** i FOR i IN generate_series(1, step)]) * trend_state
        END AS trended,
        season_states[(step - 1) % nullif(len(season_states), 0) + 1] AS season,
        CASE season_type
            WHEN 'N' THEN trended WHEN 'A' THEN trended + season WHEN 'M' THEN trended * season
        END AS value,
        if(isfinite(value), value, NULL) AS y_hat
    FROM (SELECT *, (unnest(range(1, 31)) + ({origin} - last_ds))::INT AS step FROM models)
)"""


ETS_FORECAST = f"WITH {_point_forecasts_cte('last_ds')} SELECT unique_id, ds, step, y_hat FROM points"

FORECAST_FROM_SAVED_MODELS = f"""
WITH {_point_forecasts_cte("(SELECT max(last_ds) FROM ets_states)")},
base AS (SELECT unique_id, ds, y_hat FROM points WHERE y_hat IS NOT NULL),
leaves AS (SELECT * FROM base WHERE {_IS_LEAF}), {NONNEGATIVE_LEAVES_CTE}
SELECT ds, y_hat, y_rec, {SPLIT_ID_COLUMNS} FROM solved
"""

ETS_FORECAST_UNCERTAINTY = f"""
WITH {LATEST_MODELS_CTE},
carried AS (
    SELECT *,
        error_type = 'A' AND isfinite(alpha) AND isfinite(sigma2) AND sigma2 >= 0
            AND CASE trend_type
                WHEN 'N' THEN true WHEN 'A' THEN isfinite(beta) WHEN 'Ad' THEN isfinite(beta + phi)
            END
            AND CASE season_type
                WHEN 'N' THEN true WHEN 'A' THEN isfinite(gamma) AND len(season_states) > 0
            END AS is_usable,
        alpha
            + CASE trend_type
                WHEN 'A' THEN beta * step
                WHEN 'Ad' THEN beta * list_sum([phi ** i FOR i IN generate_series(1, step)])
                ELSE 0
            END
            + if(season_type = 'A' AND step % nullif(len(season_states), 0) = 0, gamma, 0) AS carry
    FROM (SELECT *, unnest(range(1, 31))::INT AS step FROM models)
)
SELECT unique_id, last_ds + step AS ds, step,
    sqrt(if(is_usable, sigma2 * (1 + coalesce(sum(carry ** 2) OVER earlier, 0)), NULL)) AS sd,
    1.281552 * sd AS half_width_80, 1.959964 * sd AS half_width_95
FROM carried
WINDOW earlier AS (
    PARTITION BY unique_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

EXPORT_LEAF_FORECASTS = f"""
WITH {latest_forecasts_cte("base_forecasts")}
SELECT ds, y_hat, {SPLIT_ID_COLUMNS} FROM latest SEMI JOIN node_history USING (unique_id) WHERE {_IS_LEAF}
"""

TUNE_SMOOTHING_GRID = f"""
WITH RECURSIVE {DENSE_NODES_CTE},
run(unique_id, alpha, beta, t, l, b, sse) AS (
    SELECT unique_id, alpha, unnest([0, 0.01, 0.04])::DOUBLE, t, y, 0::DOUBLE, 0::DOUBLE
    FROM (SELECT *, unnest([0.05, 0.1, 0.2, 0.3, 0.5, 0.8])::DOUBLE AS alpha FROM dense WHERE t = 0)
    UNION ALL
    SELECT unique_id, alpha, beta, t + 1, f + alpha * r, 0.9 * b + beta * r, sse + r * r
    FROM (
        SELECT run.*, l + 0.9 * b AS f, y - f AS r
        FROM run JOIN dense ON dense.unique_id = run.unique_id AND dense.t = run.t + 1
    )
),
best AS (
    SELECT * FROM run WHERE t = (SELECT max(t) FROM dense)
    QUALIFY sse <= min(sse) OVER (PARTITION BY unique_id) * (1 + 1e-9)
)
SELECT unique_id, alpha, beta, sse, l AS level_state, b AS trend_state FROM best
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY alpha, beta) = 1
"""

HOLT_WINTERS_FORECAST = f"""
WITH RECURSIVE {DENSE_NODES_CTE},
run(unique_id, t, l, b, seasons) AS (
    SELECT unique_id, 29, list_avg(ys[:30]), 0::DOUBLE, [y - list_avg(ys[:30]) FOR y IN ys[:30]]
    FROM packed
    UNION ALL
    SELECT unique_id, t + 1, q + 0.2 * r, 0.95 * b + 0.01 * r,
        list_append(seasons[2:], seasons[1] + 0.1 * r)
    FROM (
        SELECT run.*, l + 0.95 * b AS q, y - q - seasons[1] AS r
        FROM run JOIN dense ON dense.unique_id = run.unique_id AND dense.t = run.t + 1
    )
)
SELECT ahead.unique_id, last_ds + j AS ds,
    if(n < 60, ys[-1], l + list_sum([0.95 ** i FOR i IN generate_series(1, j)]) * b + seasons[j])
        AS y_hat
FROM (SELECT *, unnest(range(1, 31))::INT AS j FROM packed) AS ahead
LEFT JOIN run ON run.unique_id = ahead.unique_id AND run.t = n - 1
"""

BASELINE_FORECASTS = f"""
WITH {DENSE_NODES_CTE}
SELECT unique_id, last_ds + j AS ds, ys[n] AS naive,
    if(n + j > 30, ys[n + j - 30], NULL) AS seasonal_naive,
    list_avg(ys[greatest(n - 29, 1):]) AS window_mean,
    ys[n] + if(n > 1, j * (ys[n] - ys[1]) / (n - 1), 0) AS drift
FROM (SELECT *, unnest(range(1, 31))::INT AS j FROM packed)
"""

INTERMITTENT_FORECAST = f"""
WITH {CLEAN_SALES_CTE},
demands AS (
    SELECT shop_id, item_id, count(*)::INT AS demand_days, list(y ORDER BY ds) AS sizes,
        list((SELECT max(ds) FROM used) - ds ORDER BY ds) AS ages
    FROM sold WHERE y > 0 GROUP BY ALL
)
SELECT shop_id, item_id, coalesce(demands.demand_days, 0) AS demand_days,
    list_reduce(sizes, lambda size, demand: 0.9 * size + 0.1 * demand) AS demand_size,
    coalesce(list_reduce(
        [list_contains(ages, age)::DOUBLE FOR age IN range(ages[1] - 1, -1, -1)],
        lambda chance, sells: 0.98 * chance + 0.02 * sells,
        demands.demand_days / (ages[1] + 1)
    ), 0) AS demand_chance,
    coalesce(demand_size * demand_chance, 0) AS y_hat
FROM pair_periods LEFT JOIN demands USING (shop_id, item_id) WHERE periods <> 34
"""

COLD_START_CURVES = f"""
WITH {CLEAN_SALES_CTE},
launches AS (
    SELECT shop_id, item_id, min(ds) AS launch FROM used GROUP BY ALL
    HAVING launch BETWEEN (SELECT min(ds) + 30 FROM used) AND (SELECT max(ds) - 29 FROM used)
),
ages AS (
    SELECT *, launch + age_days AS ds
    FROM (SELECT *, unnest(range(30))::INT AS age_days FROM launches)
)
SELECT coalesce(category, 'unknown') AS category, age_days, count(*) AS pairs,
    avg(coalesce(y, 0)) AS y_hat
FROM ages LEFT JOIN sold USING (shop_id, item_id, ds) LEFT JOIN item_catalog USING (item_id)
GROUP BY ALL
"""
