"""Data quality checks: reconciliation with an independent provider and cross-table consistency."""
