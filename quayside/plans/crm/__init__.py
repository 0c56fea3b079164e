"""CRM jobs that load raw API pages into deduplicated entity tables and build reports from them."""
