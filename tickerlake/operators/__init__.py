"""Relational operators over bar and mart frames: windows, joins,
aggregates, filters, ordering and data-quality checks."""
