"""SQL equivalents of the :mod:`tiercast.queries.reconciliation` queries that have a closed form."""

from tiercast.queries.common_sql import (
    DEPTH_EXPR,
    LATEST_MODELS_CTE,
    NONNEGATIVE_LEAVES_CTE,
    PARENT_ID_EXPR,
    latest_forecasts_cte,
)

BASE_AND_LEAVES = f"""{latest_forecasts_cte("base_forecasts")},
base AS (SELECT * FROM latest),
leaves AS (SELECT * FROM latest WHERE {DEPTH_EXPR} = 3)"""

_LEAVES_WITH_ANCESTORS = f"""{BASE_AND_LEAVES},
placed AS (
    SELECT *, {PARENT_ID_EXPR} AS shop_node, split_part(unique_id, '/', 1) AS root_node FROM leaves
)"""

_ALL_LEVELS = """
SELECT unique_id, ds, base.y_hat, y_rec
FROM (
    SELECT node AS unique_id, ds, sum(y_rec) AS y_rec
    FROM (SELECT unnest([root_node, shop_node, unique_id]) AS node, ds, y_rec FROM solved)
    GROUP BY ALL
) LEFT JOIN base USING (unique_id, ds)
"""

# Weighted least squares with no lower bound. Reads ``weighted`` (unique_id, ds, y_hat, variance).
_UNCONSTRAINED_LEAVES = """
shop_sums AS (
    SELECT ds, root_node, shop_node, sum(placed.y_hat) AS leaf_sum, sum(variance) AS leaf_variance
    FROM placed JOIN weighted USING (unique_id, ds) GROUP BY ALL
),
shops AS (
    SELECT shop_sums.*, coalesce((y_hat - leaf_sum) / (variance + leaf_variance), 0) AS own_shift,
        if(y_hat IS NULL, 1, variance / (variance + leaf_variance)) AS follows
    FROM shop_sums JOIN weighted ON unique_id = shop_node AND weighted.ds = shop_sums.ds
),
shifts AS (
    SELECT shops.ds, shop_node, own_shift + follows * coalesce(
        (y_hat - sum(leaf_sum + leaf_variance * own_shift) OVER tree)
            / (variance + sum(leaf_variance * follows) OVER tree),
        0
    ) AS shift
    FROM shops JOIN weighted ON unique_id = root_node AND weighted.ds = shops.ds
    WINDOW tree AS (PARTITION BY shops.ds, root_node)
),
solved AS (
    SELECT placed.*, placed.y_hat + variance * shift AS y_rec
    FROM placed JOIN weighted USING (unique_id, ds) JOIN shifts USING (ds, shop_node)
)"""

_NODES = """
nodes AS (
    SELECT unique_id, ds, y_hat, count(*) AS leaves
    FROM (SELECT unnest([root_node, shop_node, unique_id]) AS unique_id, ds FROM placed)
    LEFT JOIN base USING (unique_id, ds) GROUP BY ALL
)"""

RECONCILE_OLS = f"""
WITH {_LEAVES_WITH_ANCESTORS}, {_NODES}, weighted AS (SELECT *, 1::DOUBLE AS variance FROM nodes),
{_UNCONSTRAINED_LEAVES} {_ALL_LEVELS}
"""

RECONCILE_VARIANCE_WEIGHTS = f"""
WITH {_LEAVES_WITH_ANCESTORS}, {_NODES}, {LATEST_MODELS_CTE},
weighted AS (
    SELECT nodes.*, sigma2 * if(error_type = 'M', level_state ** 2, 1) AS modelled,
        if(isfinite(modelled) AND modelled > 0, modelled, leaves) AS variance
    FROM nodes LEFT JOIN models USING (unique_id)
), {_UNCONSTRAINED_LEAVES}
SELECT reconciled.*, variance AS error_variance
FROM ({_ALL_LEVELS}) AS reconciled JOIN weighted USING (unique_id, ds)
"""

RECONCILE_NONNEGATIVE = (
    f"WITH {BASE_AND_LEAVES}, {NONNEGATIVE_LEAVES_CTE} {_ALL_LEVELS}"
)

RECONCILE_BOTTOM_UP = f"""
WITH {_LEAVES_WITH_ANCESTORS}, solved AS (SELECT *, greatest(y_hat, 0) AS y_rec FROM placed)
SELECT *, y_hat - y_rec AS gap FROM ({_ALL_LEVELS})
"""

RECONCILE_TOP_DOWN = f"""
WITH {_LEAVES_WITH_ANCESTORS},
weighted AS (
    SELECT placed.*, greatest(coalesce(sold, 0), 0) AS weight
    FROM placed LEFT JOIN (
        SELECT unique_id, sum(y) AS sold FROM node_history WHERE isfinite(y) GROUP BY ALL
    ) USING (unique_id)
),
solved AS (
    SELECT weighted.*, if(root.y_hat < 0, 0, root.y_hat) * if(
        sum(weight) OVER tree > 0, weight / sum(weight) OVER tree, 1 / count(*) OVER tree
    ) AS y_rec
    FROM weighted LEFT JOIN base AS root ON root.unique_id = root_node AND root.ds = weighted.ds
    WINDOW tree AS (PARTITION BY weighted.ds, root_node)
) {_ALL_LEVELS}
"""

RECONCILE_MIDDLE_OUT = f"""
WITH {_LEAVES_WITH_ANCESTORS},
weighted AS (SELECT *, greatest(y_hat, 0) AS weight FROM placed),
solved AS (
    SELECT weighted.*, if(shop.y_hat IS NULL, weight, greatest(shop.y_hat, 0) * if(
        sum(weight) OVER items > 0, weight / sum(weight) OVER items, 1 / count(*) OVER items
    )) AS y_rec
    FROM weighted LEFT JOIN base AS shop ON shop.unique_id = shop_node AND shop.ds = weighted.ds
    WINDOW items AS (PARTITION BY weighted.ds, shop_node)
) {_ALL_LEVELS}
"""

ROUND_FORECASTS_COHERENTLY = """
WITH items AS (
    SELECT shop_id, item_id,
        round(greatest(sum(if(isfinite(y_rec), y_rec, 0)::DECIMAL(30, 9)), 0), 4) AS demand
    FROM (SELECT DISTINCT * FROM forecast_archive QUALIFY run_at = max(run_at) OVER ())
    GROUP BY ALL
),
shops AS (
    SELECT *, floor(demand) + (
        row_number() OVER (ORDER BY demand - floor(demand) DESC, shop_id)
            <= round(sum(demand) OVER ()) - sum(floor(demand)) OVER ()
    )::INT AS units
    FROM (SELECT shop_id, sum(demand) AS demand FROM items GROUP BY ALL)
),
rounded AS (
    SELECT 'Total' AS unique_id, sum(demand) AS demand, round(sum(demand)) AS units
    FROM shops HAVING count(*) > 0
    UNION ALL
    SELECT 'Total/' || shop_id, demand, units FROM shops
    UNION ALL
    SELECT 'Total/' || shop_id || '/' || item_id, demand, floor(demand) + (
        row_number() OVER (PARTITION BY shop_id ORDER BY demand - floor(demand) DESC, item_id)
            <= units - sum(floor(demand)) OVER (PARTITION BY shop_id)
    )::INT
    FROM items JOIN (SELECT shop_id, units FROM shops) USING (shop_id)
)
SELECT unique_id, demand::DOUBLE AS demand, units::BIGINT AS units FROM rounded
"""
