"""SQL equivalents of the :mod:`tiercast.queries.hierarchies` queries."""

from tiercast.queries.common_sql import (
    DENSE_NODES_CTE,
    DEPTH_EXPR,
    NUMBER_PATTERN,
    PARENT_ID_EXPR,
    SPLIT_ID_COLUMNS,
    CLEAN_SALES_CTE,
    dense,
)


def _clean_label_sql(column: str) -> str:
    return f"coalesce(nullif(replace(trim({column}, ' '), '/', '-'), ''), 'unknown')"


def _rollup_sql(source: str, path_expr: str) -> str:
    """Return SQL that sums ``source`` by day for each prefix of the list expression ``path_expr``."""
    return f"""
SELECT array_to_string(path[:depth], '/') AS unique_id, ds, depth::INT AS depth,
    coalesce(sum(y) FILTER (isfinite(y)), 0) AS y
FROM (SELECT {path_expr} AS path, unnest(generate_series(1, len(path))) AS depth, ds, y FROM {source})
GROUP BY ALL
"""


_VALID_LEAF_ROWS = "(SELECT * FROM leaf_panel WHERE NOT contains(total, '/'))"

HIERARCHY_ROLLUP = _rollup_sql(
    _VALID_LEAF_ROWS, "[total, shop_id::TEXT, item_id::TEXT]"
)

BUILD_HIERARCHY = f"SELECT unique_id, ds, y FROM ({HIERARCHY_ROLLUP})"

FILTER_LEAF_LEVEL = f"SELECT unique_id, ds, y FROM ({HIERARCHY_ROLLUP}) WHERE depth = 3"

BUILD_REGIONAL_HIERARCHY = _rollup_sql(
    "leaf_panel LEFT JOIN shop_directory USING (shop_id)",
    f"['Total', {_clean_label_sql('region')}, {_clean_label_sql('city')}, shop_id::TEXT, item_id::TEXT]",
)

BUILD_PRODUCT_HIERARCHY = f"""
WITH {CLEAN_SALES_CTE},
kept AS (
    SELECT * FROM used QUALIFY count(DISTINCT date_block_num) OVER (PARTITION BY item_id) >= 34
), {dense("kept", "item_id")}
""" + _rollup_sql(
    "dense LEFT JOIN item_catalog USING (item_id)",
    f"['Total', {_clean_label_sql('category')}, item_id::TEXT]",
)

NODE_ID = f"""
SELECT DISTINCT total, shop_id, item_id, concat_ws('/', total, shop_id, item_id) AS unique_id
FROM {_VALID_LEAF_ROWS}
"""

SUMMING_MATRIX = f"""
SELECT unnest([total, total || '/' || shop_id, leaf.unique_id]) AS unique_id,
    leaf.unique_id AS leaf_id
FROM ({NODE_ID}) AS leaf
"""

LEVEL_TAGS = f"""
SELECT unique_id, ['total', 'total/shop_id', 'total/shop_id/item_id'][{DEPTH_EXPR}] AS level,
    {DEPTH_EXPR}::INT AS depth, {PARENT_ID_EXPR} AS parent_id, {SPLIT_ID_COLUMNS}, count(*) AS leaves
FROM ({SUMMING_MATRIX}) GROUP BY unique_id
"""

SPLIT_NODE_ID = f"""
SELECT ds, y, {SPLIT_ID_COLUMNS}
FROM node_history WHERE regexp_full_match(unique_id, 'Total(/{NUMBER_PATTERN}){{0,2}}')
"""

CALENDAR_ROLLUP = f"""
WITH {DENSE_NODES_CTE}
SELECT unique_id, grain, period_start, count(*)::INT AS days,
    count(*) = if(grain = 'week', 7, day(last_day(period_start))) AS is_whole, sum(y) AS y
FROM (
    SELECT *, date_trunc(grain, ds)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM dense)
)
GROUP BY unique_id, grain, period_start
"""
