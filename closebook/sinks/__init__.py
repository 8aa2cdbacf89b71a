"""Writers: period-keyed reports, landed tables, filings, extracts and the versioned registry."""
