"""Column expressions that avoid row-at-a-time Python UDFs."""
