"""Run control: settings, the ledger of batches and jobs, watermarks, and task log analysis."""
