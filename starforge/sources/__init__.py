"""Sources and sinks: declared-schema reads, relational reads, a versioned table store, CSV export."""
