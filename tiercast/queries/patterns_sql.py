"""SQL equivalents of the :mod:`tiercast.queries.patterns` queries that need no iterative search."""

from tiercast.queries.common_sql import (
    DENSE_LEAVES_CTE,
    DENSE_NODES_CTE,
    CLEAN_SALES_CTE,
)

SEASONAL_DECOMPOSITION = f"""
WITH {DENSE_NODES_CTE},
trended AS (
    SELECT *, if(t BETWEEN 15 AND n - 16, (sum(y) OVER wide + sum(y) OVER narrow) / 60, NULL)
        AS trend
    FROM dense
    WINDOW wide AS (PARTITION BY unique_id ORDER BY t ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING),
        narrow AS (PARTITION BY unique_id ORDER BY t ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)
),
seasons AS (
    SELECT unique_id, t % 30 AS place,
        avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY unique_id) AS seasonal
    FROM trended WHERE n >= 60 GROUP BY unique_id, place
)
SELECT unique_id, ds, y, trend, seasonal, y - trend - seasonal AS remainder
FROM (SELECT *, t % 30 AS place FROM trended) LEFT JOIN seasons USING (unique_id, place)
"""

SELECT_SEASON_LENGTH = f"""
WITH {DENSE_NODES_CTE},
detrended AS (
    SELECT unique_id, t, n,
        y - regr_intercept(y, t) OVER series - t * regr_slope(y, t) OVER series AS rest
    FROM dense WHERE n >= 90 WINDOW series AS (PARTITION BY unique_id)
),
scores AS (
    SELECT unique_id, m, sum(squares) * n / (n - m) ** 2 AS score,
        min(score) OVER (PARTITION BY unique_id) AS best
    FROM (
        SELECT unique_id, n, m, count(*) * var_pop(rest) AS squares
        FROM (SELECT *, unnest(range(1, 46)) AS m FROM detrended) GROUP BY unique_id, n, m, t % m
    )
    GROUP BY unique_id, n, m
)
SELECT unique_id, min(score) FILTER (m = 1) AS score_1, min(score) FILTER (m = 30) AS score_30,
    min(score) AS best_score,
    (min(m) FILTER (score <= best + 1e-9 * (1 + best)))::INT AS season_length
FROM packed LEFT JOIN scores USING (unique_id) GROUP BY ALL
"""

LEVEL_SHIFTS = f"""
WITH {DENSE_NODES_CTE},
splits AS (
    SELECT unique_id, last_ds - (n - a - 1)::INT AS shift_ds, list_avg(ys[:a]) AS mean_before,
        list_avg(ys[a + 1:]) AS mean_after,
        a * (n - a) / n * (mean_before - mean_after) ** 2 / squares AS explained
    FROM (
        SELECT *, n * list_var_pop(ys) AS squares, unnest(generate_series(30, n - 30)) AS a
        FROM packed WHERE list_min(ys) < list_max(ys)
    )
    QUALIFY explained >= max(explained) OVER (PARTITION BY unique_id) * (1 - 1e-9)
)
SELECT unique_id, shift_ds, mean_before, mean_after, explained
FROM packed LEFT JOIN splits USING (unique_id)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY shift_ds) = 1
"""

DEMAND_PATTERN_CLASSES = f"""
WITH {CLEAN_SALES_CTE},
demands AS (
    SELECT shop_id, item_id, count(*)::INT AS days,
        if(days > 1, (max(ds) - min(ds)) / (days - 1), NULL) AS adi,
        if(days > 1, var_pop(y) / avg(y) ** 2, NULL) AS cv2
    FROM sold WHERE y > 0 GROUP BY shop_id, item_id
)
SELECT shop_id, item_id, coalesce(days, 0) AS demand_days, adi, cv2, CASE
    WHEN demand_days < 2 THEN 'too_few'
    WHEN round(adi, 9) < 1.32 THEN if(round(cv2, 9) < 0.49, 'smooth', 'erratic')
    ELSE if(round(cv2, 9) < 0.49, 'intermittent', 'lumpy') END AS demand_class
FROM pair_periods LEFT JOIN demands USING (shop_id, item_id)
"""

ZERO_SALES_RUNS = f"""
WITH {DENSE_LEAVES_CTE},
marked AS (
    SELECT *, count(*) FILTER (y <> 0) OVER in_order AS run,
        avg(y) OVER (in_order ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS usual
    FROM dense WINDOW in_order AS (PARTITION BY shop_id, item_id ORDER BY t)
)
SELECT shop_id, item_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INT AS days,
    CASE WHEN days = n THEN 'whole' WHEN min(t) = 0 THEN 'leading'
        WHEN max(t) = n - 1 THEN 'trailing' ELSE 'inner' END AS kind,
    if(min(t) = 0, NULL, greatest(0, days * arg_min(usual, t))) AS missed_units
FROM marked WHERE y = 0 GROUP BY shop_id, item_id, n, run HAVING days >= 14
"""

CAP_SALES_SPIKES = f"""
WITH {DENSE_LEAVES_CTE},
caps AS (
    SELECT shop_id, item_id, list(y ORDER BY y)[ceil(count(*) / 4)::INT] AS q1,
        list(y ORDER BY y)[ceil(3 * count(*) / 4)::INT] AS q3, q3 + 3 * greatest(1, q3 - q1) AS cap
    FROM dense WHERE y > 0 GROUP BY shop_id, item_id HAVING count(*) >= 10
)
SELECT shop_id, item_id, ds, y, if(y > cap, cap, y) AS y_clean, coalesce(y > cap, false) AS is_spike
FROM dense LEFT JOIN caps USING (shop_id, item_id)
"""
