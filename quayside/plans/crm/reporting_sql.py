"""DuckDB reference queries for the jobs in ``reporting``."""

from quayside.plans.shared_sql import (
    CURRENT_DEALS_CTE,
    PAGES_CTE,
    json_field_sql,
    cast_text_sql,
    latest_record_sql,
)

PRODUCT_PRICES_SQL = f"""
WITH {PAGES_CTE}, products AS (
    SELECT region, record_id, record ->> '$.name' AS name, json_extract(record, '$.prices[*]') AS prices
    FROM pull_records WHERE entity = 'PRODUCTS' AND {latest_record_sql("region")}
)
SELECT region, record_id AS product_id, CAST(place - 1 AS INTEGER) AS position, name,
       entry ->> '$.currency' AS currency, {json_field_sql("entry", "price", "decimal(18,4)")} AS price,
       {json_field_sql("entry", "cost", "decimal(18,4)")} AS cost,
       {json_field_sql("entry", "overhead_cost", "decimal(18,4)")} AS overhead_cost
FROM (SELECT *, unnest(prices) AS entry, generate_subscripts(prices, 1) AS place FROM products)
WHERE json_type(entry) = 'OBJECT'
"""

DEALS_WITH_PARTIES_SQL = f"""
WITH {PAGES_CTE}, {CURRENT_DEALS_CTE}, organizations AS (
    SELECT region, record_id, record ->> '$.name' AS name
    FROM page_records WHERE entity = 'ORGANIZATIONS' AND {latest_record_sql("region")}
), persons AS (
    SELECT region, {cast_text_sql("id", "bigint")} AS record_id, name FROM staged_persons
    QUALIFY 1 = row_number() OVER (
        PARTITION BY region, record_id
        ORDER BY {cast_text_sql("update_time", "timestamp_ntz")} DESC NULLS LAST, staged_row_id DESC
    )
)
SELECT d.region, d.id, org_id,
       if(org_id IS NULL, 'NONE', if(o.record_id IS NULL, 'DANGLING', 'FOUND')) AS org_link,
       o.name AS current_org_name, person_id,
       if(person_id IS NULL, 'NONE', if(p.record_id IS NULL, 'DANGLING', 'FOUND')) AS person_link,
       p.name AS current_person_name
FROM current_deals d
LEFT JOIN organizations o ON o.region = d.region AND o.record_id = org_id
LEFT JOIN persons p ON p.region = d.region AND p.record_id = person_id
"""

ORGANIZATION_DEAL_TOTALS_SQL = f"""
WITH {CURRENT_DEALS_CTE}
SELECT region, org_id, currency, count(*) AS deals, count(*) FILTER (WHERE status = 'open') AS open_deals,
       count(*) FILTER (WHERE status = 'won') AS won_deals, count(*) FILTER (WHERE status = 'lost') AS lost_deals,
       CAST(coalesce(sum(if(status = 'open', value, NULL)), 0) AS DECIMAL(28, 4)) AS open_value,
       CAST(coalesce(sum(if(status = 'won', value, NULL)), 0) AS DECIMAL(28, 4)) AS won_value,
       max(update_time) AS last_update
FROM current_deals WHERE NOT coalesce(deleted, false) GROUP BY region, org_id, currency
"""

DEAL_VERSION_HISTORY_SQL = """
SELECT region, id, CAST(row_number() OVER deal AS INTEGER) AS version_no, update_time AS valid_from,
       lead(update_time) OVER deal AS valid_to, status, stage_id, value
FROM (
    SELECT * FROM wh_deals WHERE id IS NOT NULL AND update_time IS NOT NULL
    QUALIFY load_row_id = max(load_row_id) OVER (PARTITION BY region, id, update_time)
)
WINDOW deal AS (PARTITION BY region, id ORDER BY update_time)
"""
