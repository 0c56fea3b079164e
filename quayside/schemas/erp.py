"""Schemas for the ERP source tables and the raw files that land in the warehouse."""

from __future__ import annotations

from dataclasses import dataclass, replace

from quayside.schemas.columns import Columns, parse_schema, numbered_columns_ddl

# A job whose name has this suffix extracts only the primary keys of its table.
KEY_EXTRACT_SUFFIX = "_PE"

# Key of the sentinel row at the end of every extract file.
SENTINEL_KEY = -1


@dataclass(frozen=True)
class SourceTable:
    """An ERP table whose first column is its integer primary key.

    Attributes:
        time_layout: Timestamp format used in the table's extract files.
        change_column: Last-modified column, used to filter incremental extracts and order row versions.
    """

    name: str
    columns: Columns
    time_layout: str = "MM-dd-yyyy HH:mm:ss"
    change_column: str = "last_update_date"

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    def keys_only(self) -> SourceTable:
        """Return the single-column table definition for a key-only extract of this table."""
        return replace(
            self,
            name=self.name + KEY_EXTRACT_SUFFIX,
            columns={self.key: self.columns[self.key]},
        )


# Both schemas use the ERP's column names, in the order they appear in its extract files.
AGING_LINES = SourceTable(
    "AP_AGING_PERIOD_LINES",
    parse_schema(f"""
        aging_period_line_id bigint, last_updated_by string, last_update_date timestamp_ntz,
        created_by string, creation_date timestamp_ntz, aging_period_id bigint,
        period_sequence_num bigint, days_start bigint, days_to bigint, type string,
        {numbered_columns_ddl("report_heading", 3)}, attribute_category string, {numbered_columns_ddl("attribute", 15)},
        last_update_login string, object_version_number bigint, seed_data_source string
    """),
)

ACCOUNTS = SourceTable(
    "GL_CODE_COMBINATIONS",
    parse_schema(f"""
        code_combination_id bigint, last_update_date timestamp_ntz, last_updated_by string,
        chart_of_accounts_id bigint, detail_posting_allowed_flag string,
        detail_budgeting_allowed_flag string, account_type string, enabled_flag string,
        summary_flag string, {numbered_columns_ddl("segment", 30)}, description string, template_id bigint,
        allocation_create_flag string, start_date_active timestamp_ntz, end_date_active timestamp_ntz,
        {numbered_columns_ddl("attribute", 10)}, {numbered_columns_ddl("attribute_date", 5, "timestamp_ntz")},
        {numbered_columns_ddl("attribute_number", 5, "decimal(38,10)")}, attribute_category string,
        {numbered_columns_ddl("segment_attribute", 42)}, jgzz_recon_flag string, jgzz_recon_context string,
        {numbered_columns_ddl("reference", 5)}, preserve_flag string, refresh_flag string,
        igi_balanced_budget_flag string, company_cost_center_org_id bigint, revaluation_id bigint,
        ledger_segment string, ledger_type_code string, alternate_code_combination_id bigint,
        financial_category string, object_version_number bigint, creation_date timestamp_ntz,
        created_by string, last_update_login string, disabled_by_feature_code string,
        cvc_end_date timestamp_ntz
    """),
    time_layout="MM-dd-yyyy HH-mm-ss",
)

SOURCE_TABLES = (AGING_LINES, ACCOUNTS)

LANDED_LINES = parse_schema(
    "file_name string, line_no bigint, modified_at timestamp_ntz, line string"
)

RAW_FILES = parse_schema(
    "file_name string, piece_no bigint, modified_at timestamp_ntz, content string"
)

POSTINGS = parse_schema("""
    load_row_id bigint, loaded_at timestamp_ntz, posting_id bigint, sequence_no bigint, worker_id bigint,
    department string, start_date date, end_date date, last_update_date timestamp_ntz, last_updated_by string
""")
