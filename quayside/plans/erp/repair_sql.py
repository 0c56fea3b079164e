"""DuckDB reference queries for the jobs in ``repair``, assuming an empty warehouse where every file is missing."""

from quayside.plans.erp.extract_sql import EXTRACT_AGING_LINES_SQL
from quayside.plans.shared_sql import chunk_size

REPAIR_AGING_EXTRACT_SQL = f"""
SELECT DISTINCT chunk_no, (chunk_no - 1) * size + 1 AS row_from, chunk_no * size + 1 AS row_to
FROM (SELECT chunk_no, {chunk_size("'AP_AGING_PERIOD_LINES'")} AS size FROM ({EXTRACT_AGING_LINES_SQL}))
"""
