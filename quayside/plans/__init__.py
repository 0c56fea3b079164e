"""Pipeline jobs: ``crm`` syncs API feeds, ``erp`` extracts and loads tables, ``runs`` maintains the run ledger.

Every job has an entry point ``job(spark, data_dir, ...)`` that reads its input tables from a directory
and returns its result. Jobs that write, or that read tables modified by other jobs, take ``warehouse_dir``;
without it they do a dry run on the inputs alone. Date-dependent jobs take ``as_of``. The underlying
transformations operate on DataFrames and can be used independently.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
