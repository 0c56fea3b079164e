"""Readers and writers for input tables, warehouse tables, CSV files, databases and the paginated API."""
