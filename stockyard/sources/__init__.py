"""Sources: declared schemas, typed reads, typed loads and dictionary checks."""
