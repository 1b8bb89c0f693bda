"""Data quality audits of the inputs and the report: malformed, late, unmapped, dropped or double-counted records."""
