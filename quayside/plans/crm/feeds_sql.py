"""DuckDB reference queries for the jobs in ``feeds``."""

from quayside.plans.shared_sql import is_feed_enabled_sql

ENABLED_FEEDS_SQL = f"""
SELECT entity, region, {is_feed_enabled_sql("feed")} AS enabled, entity || '_' || region AS feed_name,
       entity[1] || lower(entity[2:]) AS table_label, CASE region WHEN 'US' THEN 'US' ELSE 'Canada' END AS country
FROM (
    SELECT entity, unnest(['US', 'CANADA']) AS region
    FROM (SELECT unnest(['DEALS', 'ORGANIZATIONS', 'PERSONS', 'PRODUCTS']) AS entity)
) feed
"""

REGION_SETTING_SQL = """
SELECT * FROM (
    SELECT entity, 'US' AS region, us_setting AS setting, switch_no FROM feed_switches
    UNION ALL SELECT entity, 'CANADA', canada_setting, switch_no FROM feed_switches
)
WHERE entity IS NOT NULL AND setting IS NOT NULL
QUALIFY switch_no = max(switch_no) OVER (PARTITION BY entity, region)
"""
