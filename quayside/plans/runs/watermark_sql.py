"""DuckDB reference queries for the jobs in ``watermark``."""

from quayside.plans.shared_sql import BATCHES_CTE, SETTINGS_CTE, WINDOW_END

ADVANCE_WATERMARK_SQL = f"""
WITH {BATCHES_CTE}, marks AS (
    SELECT flow, max(value) AS old_value FROM batch_parameters
    WHERE parameter_name = 'SRC_EXTRACT_START_DATE' GROUP BY flow
), loads AS (
    SELECT flow, last(status ORDER BY start_date, batch_id) AS status FROM batches
    WHERE batch_name = 'LOAD' GROUP BY flow
), judged AS (
    SELECT *, coalesce(ends_with(flow, '_INCR') AND status = 'COMPLETED' AND extracted_to IS NOT NULL, false) AS moves
    FROM marks LEFT JOIN loads USING (flow) LEFT JOIN extracted USING (flow)
)
SELECT flow, old_value, if(moves, strftime(extracted_to - INTERVAL 3 DAY, '%Y-%m-%d %H:%M:%S'), old_value) AS new_value,
       moves AS advanced
FROM judged
"""

LOOKBACK_EXTRACT_SQL = f"""
WITH {BATCHES_CTE}, {SETTINGS_CTE}, starts AS (
    SELECT flow, date_trunc('day', coalesce(extracted_to - INTERVAL 3 DAY, src_extract_start_date)) AS opens
    FROM settings LEFT JOIN extracted USING (flow) WHERE ends_with(flow, '_INCR')
)
SELECT flow, code_combination_id, last_update_date, strftime(opens, '%m-%d-%Y') AS window_start,
       '03-10-2024' AS window_end
FROM starts JOIN gl_code_combinations ON last_update_date BETWEEN opens AND {WINDOW_END}
"""
