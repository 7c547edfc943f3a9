"""Column functions: NTZ time arithmetic and dictionary lookups."""
