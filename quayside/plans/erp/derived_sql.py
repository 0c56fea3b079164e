"""DuckDB reference SQL for the jobs in ``derived``."""

DERIVED_TABLES_BY_DEPTH_SQL = """
SELECT chart_of_accounts_id, account_type, count(*) AS accounts,
       count(DISTINCT concat(segment1, '-', segment2, '-', segment3, '-', segment4)) AS distinct_codes,
       max(last_update_date) AS last_change,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY chart_of_accounts_id) AS DOUBLE) AS share
FROM gl_code_combinations WHERE enabled_flag = 'Y' AND summary_flag = 'N'
GROUP BY chart_of_accounts_id, account_type
"""
