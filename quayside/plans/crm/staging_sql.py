"""DuckDB reference queries for the jobs in ``staging``."""

from quayside.plans.shared_sql import cast_text_sql
from quayside.schemas.crm import DEALS, PERSONS

_DEAL_FIELDS = ", ".join(
    f"""nullif("{name}", '') AS "{name}\"""" if sql_type == "string" else f'"{name}"'
    for name, sql_type in (
        {"region": "string", "slice": "string"} | DEALS.manifest
    ).items()
)

STAGE_DEALS_CSV_SQL = f"SELECT {_DEAL_FIELDS} FROM wh_deals"

_PERSON_FIELDS = {
    name: cast_text_sql(f"nullif(p.{name}, '')", sql_type)
    for name, sql_type in (
        {"region": "string", "slice": "string"} | PERSONS.manifest
    ).items()
}

POSITIONAL_LOAD_SQL = f"""
SELECT staged_row_id, {", ".join(f'{expr} AS "{name}"' for name, expr in _PERSON_FIELDS.items())}
FROM staged_persons p
WHERE {" AND ".join(f"(coalesce(p.{name}, '') = '' OR {expr} IS NOT NULL)" for name, expr in _PERSON_FIELDS.items())}
"""
