"""Writers: versioned keyed tables, period-keyed report tables and keyed messages."""
