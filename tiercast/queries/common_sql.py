"""Common table expressions (CTEs) and SQL fragments shared across queries."""

DATED_SALES_CTE = r"""
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              AND date NOT LIKE '%.0000'
            THEN try_strptime(date, '%d.%m.%Y')::DATE END AS ds,
        CASE WHEN isfinite(item_cnt_day) THEN item_cnt_day ELSE 0 END AS y
    FROM daily_sales
)"""

CLEAN_SALES_CTE = f"""{DATED_SALES_CTE},
used AS (
    SELECT * FROM dated WHERE ds IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
sold AS (SELECT shop_id, item_id, ds, sum(y) AS y FROM used GROUP BY ALL),
pair_periods AS (
    SELECT shop_id, item_id, count(DISTINCT date_block_num)::INT AS periods FROM used GROUP BY ALL
),
complete AS (SELECT shop_id, item_id FROM pair_periods WHERE periods = 34)"""

PAIR_NODE_IDS_EXPR = (
    "['Total', 'Total/' || shop_id, 'Total/' || shop_id || '/' || item_id]"
)
NUMBER_PATTERN = "(0|[1-9][0-9]{0,17})"
DEPTH_EXPR = "len(string_split(unique_id, '/'))"
PARENT_ID_EXPR = "CASE WHEN contains(unique_id, '/') THEN regexp_replace(unique_id, '/[^/]*$', '') END"
SPLIT_ID_COLUMNS = """split_part(unique_id, '/', 1) AS total,
    try_cast(split_part(unique_id, '/', 2) AS BIGINT) AS shop_id,
    try_cast(split_part(unique_id, '/', 3) AS BIGINT) AS item_id"""

LATEST_MODELS_CTE = """
models AS (
    SELECT * FROM ets_states
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY model_id DESC) = 1
)"""

PUBLISHED_FORECASTS_CTE = """
published AS (SELECT DISTINCT * FROM forecast_archive WHERE isfinite(y_rec)),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY shop_id, item_id, ds) AS versions FROM published
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id, ds ORDER BY run_at DESC) = 1
)"""

LATEST_CORRECTIONS_CTE = """
winners AS (
    SELECT shop_id, item_id, ds, correction_id, change_type = 'delete' AS is_deleted,
        CASE WHEN change_type = 'set' THEN item_cnt_day END AS y,
        count(*) OVER (PARTITION BY shop_id, item_id, ds) AS changes
    FROM sales_corrections
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND ds IS NOT NULL
        AND (change_type = 'delete' OR change_type = 'set' AND isfinite(item_cnt_day))
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id, ds ORDER BY correction_id DESC) = 1
)"""


def date_range_expr(start_expr: str, end_expr: str) -> str:
    """Return SQL that generates one row per day between two date expressions, inclusive."""
    return f"unnest(generate_series({start_expr}, {end_expr}, INTERVAL 1 DAY))::DATE"


def table_date_range_expr(table: str) -> str:
    """Return SQL that generates one row per day in a table's ``ds`` range."""
    return date_range_expr(
        f"(SELECT min(ds) FROM {table})", f"(SELECT max(ds) FROM {table})"
    )


def dense(table: str, keys: str) -> str:
    """Build CTEs of zero-filled series of length ``n``: ``dense`` (0-based day ``t``) and ``packed``."""
    return f"""
dense AS (
    SELECT {keys}, ds, coalesce(y, 0) AS y, ds - min(ds) OVER () AS t,
        max(ds) OVER () - min(ds) OVER () + 1 AS n
    FROM (SELECT {keys}, {table_date_range_expr(table)} AS ds FROM (SELECT DISTINCT {keys} FROM {table}))
    LEFT JOIN (SELECT {keys}, ds, sum(y) FILTER (isfinite(y)) AS y FROM {table} GROUP BY ALL)
        USING ({keys}, ds)
),
packed AS (
    SELECT {keys}, n, max(ds) AS last_ds, list(y ORDER BY ds) AS ys FROM dense GROUP BY ALL
)"""


def latest_forecasts_cte(table: str) -> str:
    """Build the ``latest`` CTE: the most recent finite forecast per node and day."""
    return f"""
latest AS (
    SELECT * FROM {table} WHERE isfinite(y_hat)
    QUALIFY row_number() OVER (PARTITION BY unique_id, ds ORDER BY forecast_id DESC) = 1
)"""


DENSE_NODES_CTE = dense("node_history", "unique_id")
DENSE_LEAVES_CTE = dense("leaf_panel", "shop_id, item_id")

# Requires WITH RECURSIVE. ``run`` has one row for each day a model is rolled forward.
ROLLED_MODELS_CTE = f"""{LATEST_MODELS_CTE},
observed AS (
    SELECT unique_id, ds, sum(y) FILTER (isfinite(y)) AS y FROM node_history GROUP BY ALL
),
runnable AS (
    SELECT unique_id, last_ds, trend_type, season_type, alpha, level_state,
        if(trend_type = 'N', 0, beta) AS beta, if(trend_type = 'N', 0, trend_state) AS trend_state,
        if(trend_type = 'Ad', phi, 1) AS phi, if(season_type = 'N', 0, gamma) AS gamma,
        if(season_type = 'N', [0::DOUBLE], season_states) AS season_states
    FROM models SEMI JOIN node_history USING (unique_id)
    WHERE trend_type IN ('N', 'A', 'Ad') AND season_type IN ('N', 'A', 'M')
),
run(unique_id, ds, days, l, b, seasons, r) AS (
    SELECT unique_id, last_ds, 0, level_state, trend_state, season_states, NULL::DOUBLE
    FROM runnable WHERE isfinite(alpha + beta + gamma + phi) AND len(season_states) > 0
    UNION ALL
    SELECT unique_id, ds, days, q + alpha * e, phi * b + beta * e,
        list_append(seasons[2:], s + gamma * if(season_type = 'M', error / q, error)), error
    FROM (
        SELECT run.unique_id, run.ds + 1 AS ds, days + 1 AS days, b, seasons, alpha, beta, gamma,
            phi, season_type, l + phi * b AS q, seasons[1] AS s,
            coalesce(y, 0) - if(season_type = 'M', q * s, q + s) AS error,
            if(season_type = 'M', error / s, error) AS e
        FROM run JOIN runnable USING (unique_id)
        LEFT JOIN observed ON observed.unique_id = run.unique_id AND observed.ds = run.ds + 1
        WHERE run.ds < (SELECT max(ds) FROM observed)
    )
),
rolled AS (
    SELECT * FROM (
        SELECT * FROM run QUALIFY days = max(days) OVER (PARTITION BY unique_id)
    ) JOIN runnable USING (unique_id)
    WHERE isfinite(l + b + list_sum(seasons)) AND list_count(seasons) = len(seasons)
)"""

# Exact non-negative least squares for three levels, by sorting the breakpoints at which leaves
# become positive. Reads ``base`` and ``leaves``, both (unique_id, ds, y_hat), and defines ``solved``.
NONNEGATIVE_LEAVES_CTE = f"""
ranked AS (
    SELECT leaf.*, greatest(leaf.y_hat, 0) AS own,
        if(shop.y_hat < 0, 0, shop.y_hat) AS shop_hat,
        if(root.y_hat < 0, 0, root.y_hat) AS root_hat,
        row_number() OVER by_size AS k, sum(greatest(leaf.y_hat, 0)) OVER by_size AS top_sum
    FROM (SELECT *, {PARENT_ID_EXPR} AS shop_node, split_part(unique_id, '/', 1) AS root_node FROM leaves)
        AS leaf
    LEFT JOIN base AS shop ON shop.unique_id = shop_node AND shop.ds = leaf.ds
    LEFT JOIN base AS root ON root.unique_id = root_node AND root.ds = leaf.ds
    WINDOW by_size AS (PARTITION BY leaf.ds, shop_node ORDER BY leaf.y_hat DESC, leaf.unique_id)
),
kinks AS (
    SELECT *, coalesce(top_sum - (k + 1) * own - shop_hat, -own) AS kink,
        if(shop_hat IS NULL, 1, 1 / (k * (k + 1))) AS steepening
    FROM ranked
),
root_candidates AS (
    SELECT *,
        (root_hat + sum(steepening * kink) OVER passed) / (1 + sum(steepening) OVER passed)
            AS candidate
    FROM kinks WINDOW passed AS (PARTITION BY ds, root_node ORDER BY kink, unique_id)
),
root_shifts AS (
    SELECT *, coalesce(least(root_hat, min(candidate) OVER (PARTITION BY ds, root_node)), 0) AS mu
    FROM root_candidates
),
solved AS (
    SELECT *, greatest(0, own + coalesce(
        least(
            mu + shop_hat,
            min((mu + shop_hat - top_sum) / (1 + k)) OVER (PARTITION BY ds, shop_node)
        ),
        mu
    )) AS y_rec
    FROM root_shifts
)"""
