"""Batch SQL equivalents of the final results of the :mod:`tiercast.queries.streams` queries."""

from tiercast.queries.common_sql import (
    NONNEGATIVE_LEAVES_CTE,
    PAIR_NODE_IDS_EXPR,
    PUBLISHED_FORECASTS_CTE,
    CLEAN_SALES_CTE,
    LATEST_CORRECTIONS_CTE,
    date_range_expr,
)
from tiercast.queries.reconciliation_sql import BASE_AND_LEAVES

STREAM_SALES_INGEST = f"""
WITH {CLEAN_SALES_CTE}
SELECT DISTINCT ds, date_block_num, shop_id, item_id,
    if(isfinite(item_price), item_price, NULL) AS item_price,
    if(isfinite(item_cnt_day), item_cnt_day, NULL) AS item_cnt_day
FROM used
"""

STREAM_NODE_TOTALS = f"""
WITH {CLEAN_SALES_CTE}
SELECT unique_id, ds, sum(y) AS y, count(*) AS n_rows, count(*) FILTER (is_late) AS late_rows,
    sum(if(is_late, 0, y)) AS y_on_time
FROM (
    SELECT unnest(['Total', 'Total/' || shop_id]) AS unique_id, ds, y,
        received_at::DATE - ds > 2 AS is_late
    FROM used
)
GROUP BY ALL
"""

STREAM_SERIES_COMPLETENESS = f"""
WITH {CLEAN_SALES_CTE}
SELECT shop_id, item_id, count(*)::INT AS periods,
    list(seen_at ORDER BY seen_at)[34] AS qualified_at, periods = 34 AS is_complete
FROM (
    SELECT shop_id, item_id, min(received_at) AS seen_at
    FROM used WHERE date_block_num IS NOT NULL GROUP BY shop_id, item_id, date_block_num
)
GROUP BY shop_id, item_id HAVING periods >= 34
"""

STREAM_SMOOTHED_LEVELS = f"""
WITH {CLEAN_SALES_CTE}
SELECT unique_id, last_ds, sum(0.1 * y * 0.9 ** (last_ds - ds)) AS y_hat
FROM (SELECT unnest({PAIR_NODE_IDS_EXPR}) AS unique_id, ds, y, max(ds) OVER () AS last_ds FROM sold)
GROUP BY ALL
"""

STREAM_SHOP_SILENCES = f"""
WITH {CLEAN_SALES_CTE},
silent AS (
    SELECT *, ds - (row_number() OVER (PARTITION BY shop_id ORDER BY ds))::INT AS run
    FROM (
        SELECT shop_id, {date_range_expr("min(ds)", "(SELECT max(ds) FROM used)")} AS ds
        FROM used GROUP BY shop_id
    ) ANTI JOIN used USING (shop_id, ds)
)
SELECT shop_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INT AS days,
    last_ds = (SELECT max(ds) FROM used) AS is_open
FROM silent GROUP BY shop_id, run HAVING days >= 3
"""

STREAM_SALES_CORRECTIONS = f"WITH {LATEST_CORRECTIONS_CTE} SELECT * FROM winners"

STREAM_RECONCILE_FORECASTS = f"""
WITH {BASE_AND_LEAVES}, {NONNEGATIVE_LEAVES_CTE}
SELECT unique_id, ds, forecast_id, y_hat, y_rec FROM solved
"""

STREAM_FORECAST_ERRORS = f"""
WITH {CLEAN_SALES_CTE}, {PUBLISHED_FORECASTS_CTE}
SELECT shop_id, ds, count(*) AS pairs, sum(y_rec) AS y_rec, sum(coalesce(y, 0)) AS y,
    sum(abs(y_rec - coalesce(y, 0))) AS abs_error
FROM (SELECT * FROM newest SEMI JOIN used USING (shop_id, ds))
LEFT JOIN sold USING (shop_id, item_id, ds)
GROUP BY ALL
"""
