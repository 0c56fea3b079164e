"""Default settings for the job entry points."""

from datetime import datetime

# Job logic never depends on the system clock, so runs are reproducible. The CLI passes the current time;
# this is the default for callers that do not specify one.
RUN_TIME = datetime(2024, 3, 10, 0, 15)

INCREMENTAL_FLOW = "MAIN_INCR"
HISTORY_FLOW = "MAIN_HIST"
KEY_FLOW = "MAIN_PE"

# The batch_name that identifies active jobs in the catalog.
LIVE_BATCH = "DWH_LOAD"

# Fallbacks for when the settings have no positive bulk threshold or the catalog has no positive chunk size.
BULK_ROWS = 100_000
CHUNK_ROWS = 100_000
