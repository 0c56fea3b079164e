"""Incremental warehouse ingestion on Spark: CRM feeds, ERP extracts and their run ledger."""

__version__ = "0.1.0"
