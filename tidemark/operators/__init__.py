"""DataFrame -> DataFrame operators: aggregates, windows, joins, patterns, alerts."""
