"""SQL equivalents of the :mod:`tiercast.queries.quality` queries."""

from tiercast.queries.common_sql import (
    DATED_SALES_CTE,
    DENSE_NODES_CTE,
    DEPTH_EXPR,
    NUMBER_PATTERN,
    PARENT_ID_EXPR,
    CLEAN_SALES_CTE,
)

VALIDATE_DAILY_SALES = f"""
WITH {DATED_SALES_CTE}
SELECT received_at::DATE AS received_day, count(*) AS n_rows,
    count(*) FILTER (shop_id IS NULL OR item_id IS NULL) AS missing_ids,
    count(*) FILTER (ds IS NULL) AS bad_dates,
    count(*) FILTER (
        date_block_num IS NULL OR date_block_num <> date_diff('month', DATE '2022-01-01', ds)
    ) AS bad_blocks,
    count(*) FILTER (isfinite(item_cnt_day) IS NOT TRUE) AS missing_quantities,
    count(*) FILTER (y < 0) AS negative_quantities,
    count(shop_id) FILTER (shop_id NOT IN (SELECT shop_id FROM shop_directory)) AS unknown_shops,
    count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM item_catalog)) AS unknown_items,
    count(ds) FILTER (shop_id IS NOT NULL AND item_id IS NOT NULL) AS usable_rows
FROM dated GROUP BY received_day
"""

REPEATED_SALES_KEYS = f"""
WITH {CLEAN_SALES_CTE}
SELECT shop_id, item_id, ds, count(*) AS n_rows, count(DISTINCT y) AS quantities, sum(y) AS y,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM used GROUP BY ALL HAVING n_rows > 1
"""

LATE_SALES_PROFILE = f"""
WITH {CLEAN_SALES_CTE}
SELECT shop_id, delay_days, count(*) AS n_rows, share_by_then
FROM (
    SELECT shop_id, (received_at::DATE - ds)::INT AS delay_days,
        cume_dist() OVER (PARTITION BY shop_id ORDER BY delay_days) AS share_by_then
    FROM used
)
GROUP BY ALL
"""

VALIDATE_LEAF_PANEL = """
SELECT *, missing_days + repeated_days + bad_values + bad_labels = 0 AS is_ready
FROM (
    SELECT shop_id, item_id, count(*) AS n_rows, min(ds) AS first_ds, max(ds) AS last_ds,
        (SELECT max(ds) - min(ds) + 1 FROM leaf_panel) - count(DISTINCT ds) AS missing_days,
        count(DISTINCT ds) FILTER (copies > 1) AS repeated_days,
        count(*) FILTER (isfinite(y) IS NOT TRUE) AS bad_values,
        count(*) FILTER (total <> 'Total') AS bad_labels
    FROM (SELECT *, count(*) OVER (PARTITION BY shop_id, item_id, ds) AS copies FROM leaf_panel)
    GROUP BY shop_id, item_id
)
"""

VALIDATE_BUNDLE = f"""
WITH ids AS (
    SELECT unique_id, {PARENT_ID_EXPR} AS parent, max(ds) AS last_ds FROM node_history GROUP BY ALL
)
SELECT unique_id, 'bad_id' AS problem
FROM ids WHERE NOT regexp_full_match(unique_id, 'Total(/{NUMBER_PATTERN}){{0,2}}')
UNION ALL
SELECT unique_id, 'no_parent' FROM ids WHERE parent NOT IN (SELECT unique_id FROM ids)
UNION ALL
SELECT unique_id, 'no_children' FROM ids
WHERE {DEPTH_EXPR} < 3 AND unique_id NOT IN (SELECT parent FROM ids WHERE parent IS NOT NULL)
UNION ALL
SELECT unique_id, 'ends_early' FROM ids WHERE last_ds < (SELECT max(last_ds) FROM ids)
UNION ALL
SELECT unique_id, 'no_model' FROM ids ANTI JOIN ets_states USING (unique_id)
UNION ALL
SELECT DISTINCT unique_id, 'no_series' FROM ets_states ANTI JOIN ids USING (unique_id)
"""

HISTORY_COHERENCE_AUDIT = f"""
WITH {DENSE_NODES_CTE},
sums AS (SELECT {PARENT_ID_EXPR} AS parent, ds, sum(y) AS children_sum FROM dense GROUP BY ALL)
SELECT parent AS unique_id, sums.ds, coalesce(dense.y, 0) AS y, children_sum,
    coalesce(dense.y, 0) - children_sum AS gap
FROM sums LEFT JOIN dense ON dense.unique_id = parent AND dense.ds = sums.ds
WHERE parent IS NOT NULL AND abs(gap) > 0.001
"""
