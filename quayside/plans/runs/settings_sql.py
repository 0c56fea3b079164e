"""DuckDB reference queries for the jobs in ``settings``."""

from quayside.plans.shared_sql import SETTINGS_CTE

PARAMETER_PIVOT_SQL = f"WITH {SETTINGS_CTE} SELECT * FROM settings"
