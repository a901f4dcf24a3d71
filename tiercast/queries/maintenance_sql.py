"""Non-incremental SQL equivalents of the :mod:`tiercast.queries.maintenance` queries."""

from tiercast.queries.common_sql import (
    PAIR_NODE_IDS_EXPR,
    PUBLISHED_FORECASTS_CTE,
    ROLLED_MODELS_CTE,
    CLEAN_SALES_CTE,
    LATEST_CORRECTIONS_CTE,
    dense,
)

MERGE_SALES_CORRECTIONS = f"""
WITH {CLEAN_SALES_CTE}, {LATEST_CORRECTIONS_CTE}
SELECT shop_id, item_id, ds, coalesce(winners.y, sold.y) AS y, correction_id
FROM sold FULL JOIN winners USING (shop_id, item_id, ds) WHERE is_deleted IS NOT TRUE
"""

PATCH_NODE_TOTALS = f"""
WITH {CLEAN_SALES_CTE}, {LATEST_CORRECTIONS_CTE}
SELECT unique_id, ds, sum(old) AS y_before, sum(new) AS y_after, count(correction_id) AS corrections
FROM (
    SELECT unnest({PAIR_NODE_IDS_EXPR}) AS unique_id, ds, correction_id, coalesce(sold.y, 0) AS old,
        if(is_deleted, 0, coalesce(winners.y, sold.y)) AS new
    FROM sold FULL JOIN winners USING (shop_id, item_id, ds)
)
GROUP BY ALL HAVING corrections > 0
"""

INCREMENTAL_HIERARCHY_REFRESH = f"""
WITH {CLEAN_SALES_CTE},
fed AS (
    SELECT unnest({PAIR_NODE_IDS_EXPR}) AS unique_id, ds, y
    FROM sold SEMI JOIN complete USING (shop_id, item_id)
), {dense("fed", "unique_id")}
SELECT unique_id, ds, y FROM dense
"""

UPSERT_CURRENT_FORECASTS = f"""
WITH {PUBLISHED_FORECASTS_CTE}
SELECT shop_id, item_id, ds, run_at, if(isfinite(y_hat), y_hat, NULL) AS y_hat, y_rec,
    (ds - last_ds)::INT AS horizon, versions
FROM newest
"""

UPDATE_ETS_STATES = f"""
WITH RECURSIVE {ROLLED_MODELS_CTE}
SELECT unique_id, ds AS last_ds, days, l AS level_state,
    if(trend_type = 'N', NULL, b) AS trend_state,
    if(season_type = 'N', NULL, seasons) AS season_states
FROM rolled
"""
