"""SQL equivalents of the :mod:`tiercast.queries.preparation` queries."""

from tiercast.queries.common_sql import (
    DATED_SALES_CTE,
    DENSE_LEAVES_CTE,
    CLEAN_SALES_CTE,
    dense,
    date_range_expr,
    table_date_range_expr,
)

_COMPLETE_SERIES_SALES = f"""{CLEAN_SALES_CTE},
kept AS (SELECT * FROM used SEMI JOIN complete USING (shop_id, item_id))"""

PREPARE_PANEL = f"""
WITH {_COMPLETE_SERIES_SALES}, {dense("kept", "shop_id, item_id")}
SELECT shop_id, item_id, ds, y, 'Total' AS total FROM dense
"""

PREPARE_RAGGED_PANEL = f"""
WITH {CLEAN_SALES_CTE},
kept AS (SELECT * FROM sold JOIN pair_periods USING (shop_id, item_id) WHERE periods >= 24),
grid AS (
    SELECT shop_id, item_id, periods, {date_range_expr("min(ds)", "(SELECT max(ds) FROM kept)")} AS ds
    FROM kept GROUP BY shop_id, item_id, periods
)
SELECT shop_id, item_id, ds, coalesce(y, 0) AS y, 'Total' AS total, periods
FROM grid LEFT JOIN sold USING (shop_id, item_id, ds)
"""

PREPARE_PANEL_AS_OF = f"""
WITH {CLEAN_SALES_CTE},
known AS (
    SELECT * FROM used WHERE received_at < TIMESTAMP '2024-07-01 12:00:00'
    QUALIFY count(DISTINCT date_block_num) OVER (PARTITION BY shop_id, item_id) = 30
), {dense("known", "shop_id, item_id")}
SELECT shop_id, item_id, ds, dense.y, coalesce(sold.y, 0) AS y_final
FROM dense LEFT JOIN sold USING (shop_id, item_id, ds)
"""

INGEST_SALES_FILES = r"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, line,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM sales_file_lines
),
texts AS (
    SELECT file_name, line_no, fields, names,
        fields[list_position(names, 'date')] AS date,
        fields[list_position(names, 'date_block_num')] AS block,
        fields[list_position(names, 'shop_id')] AS shop,
        fields[list_position(names, 'item_id')] AS item,
        fields[list_position(names, 'item_cnt_day')] AS quantity
    FROM lines
    LEFT JOIN (SELECT file_name, fields AS names FROM lines WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1 AND line <> ''
),
checked AS (
    SELECT *, CASE
        WHEN NOT coalesce(list_has_all(
            names, ['date', 'date_block_num', 'shop_id', 'item_id', 'item_cnt_day']
        ), false) THEN 'header'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
        WHEN NOT regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
            OR date LIKE '%.0000' OR try_strptime(date, '%d.%m.%Y') IS NULL THEN 'date'
        WHEN NOT (regexp_full_match(shop, '[0-9]{1,18}') AND regexp_full_match(item, '[0-9]{1,18}')
            AND regexp_full_match(block, '[0-9]{1,9}')) THEN 'key'
        WHEN NOT regexp_full_match(quantity, '(-?[0-9]+(\.[0-9]+)?)?') THEN 'quantity'
        ELSE 'ok' END AS status
    FROM texts
)
SELECT file_name, line_no, status,
    if(status = 'ok', try_strptime(date, '%d.%m.%Y')::DATE, NULL) AS ds,
    if(status = 'ok', try_cast(block AS INT), NULL) AS date_block_num,
    if(status = 'ok', try_cast(shop AS BIGINT), NULL) AS shop_id,
    if(status = 'ok', try_cast(item AS BIGINT), NULL) AS item_id,
    if(status = 'ok', try_cast(quantity AS DOUBLE), NULL) AS item_cnt_day
FROM checked
"""

PARSE_SALES_DATE = f"WITH {DATED_SALES_CTE} SELECT * EXCLUDE (date, y) FROM dated"

SELECT_MODEL_COLUMNS = (
    f"WITH {CLEAN_SALES_CTE} SELECT shop_id, item_id, ds, item_cnt_day AS y FROM used"
)

ADD_TOTAL_LEVEL = f"WITH {CLEAN_SALES_CTE} SELECT *, 'Total' AS total FROM sold"

DISTINCT_SERIES = f"WITH {CLEAN_SALES_CTE} SELECT DISTINCT shop_id, item_id FROM used"

COMPLETE_SERIES_KEYS = f"WITH {CLEAN_SALES_CTE} SELECT * FROM complete"

KEEP_COMPLETE_SERIES = f"""
WITH {_COMPLETE_SERIES_SALES}
SELECT shop_id, item_id, date_block_num, item_price, item_cnt_day, received_at, ds FROM kept
"""

DATE_BOUNDS = f"WITH {_COMPLETE_SERIES_SALES} SELECT min(ds) AS first_ds, max(ds) AS last_ds FROM kept"

DAILY_CALENDAR = (
    f"WITH {_COMPLETE_SERIES_SALES} SELECT {table_date_range_expr('kept')} AS ds"
)

SERIES_CALENDAR_GRID = f"WITH {DENSE_LEAVES_CTE} SELECT shop_id, item_id, ds FROM dense"

ZERO_FILL = f"WITH {DENSE_LEAVES_CTE} SELECT shop_id, item_id, ds, y FROM dense"

SERIES_COMPLETENESS = f"""
WITH {CLEAN_SALES_CTE}
SELECT shop_id, item_id, count(DISTINCT date_block_num)::INT AS periods,
    periods = 34 AS is_complete, min(ds) AS first_ds, max(ds) AS last_ds,
    count(DISTINCT ds)::INT AS sale_days, sum(y) AS units
FROM used GROUP BY shop_id, item_id
"""

COMPLETENESS_THRESHOLD_SWEEP = f"""
WITH {CLEAN_SALES_CTE},
pairs AS (
    SELECT shop_id, periods, sum(y) AS units
    FROM sold JOIN pair_periods USING (shop_id, item_id) GROUP BY shop_id, item_id, periods
)
SELECT threshold::INT AS threshold, count(*) FILTER (periods = threshold) AS pairs_exact,
    count(periods) AS pairs_kept, count(DISTINCT shop_id) AS shops_kept,
    coalesce(sum(units), 0) AS units_kept,
    units_kept / nullif((SELECT sum(y) FROM used), 0) AS unit_share
FROM range(1, 35) AS thresholds(threshold) LEFT JOIN pairs ON periods >= threshold
GROUP BY threshold
"""

SERIES_CHURN = f"""
WITH {CLEAN_SALES_CTE},
checked AS (
    SELECT shop_id, block, list_has_all(blocks, generate_series(block - 11, block)) AS is_in,
        list_has_all(blocks, generate_series(block - 12, block - 1)) AS was_in
    FROM (
        SELECT shop_id, list(DISTINCT date_block_num) AS blocks, unnest(range(11, 34)) AS block
        FROM used GROUP BY shop_id, item_id
    )
)
SELECT shop_id, block::INT AS date_block_num, count(*) FILTER (is_in) AS eligible,
    count(*) FILTER (is_in AND NOT was_in) AS entered,
    count(*) FILTER (was_in AND NOT is_in) AS dropped
FROM checked WHERE is_in OR was_in GROUP BY ALL
"""

# The exact counts that approx_series_counts estimates.
EXACT_SERIES_COUNTS = f"""
WITH {CLEAN_SALES_CTE},
sightings AS (
    SELECT unnest(['Total', 'Total/' || shop_id]) AS unique_id, date_block_num, count(*) AS n_rows,
        date_block_num = min(date_block_num) OVER (PARTITION BY shop_id, item_id) AS is_first
    FROM used WHERE date_block_num IS NOT NULL GROUP BY shop_id, item_id, date_block_num
)
SELECT unique_id, date_block_num, sum(n_rows)::BIGINT AS n_rows, count(*) AS active_series,
    (sum(count(*) FILTER (is_first)) OVER (PARTITION BY unique_id ORDER BY date_block_num))::BIGINT
        AS seen_series
FROM sightings GROUP BY unique_id, date_block_num
"""
