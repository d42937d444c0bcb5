"""DataFrame -> DataFrame operators: cleaning, aggregates, time series, ordering, joins,
quality checks, table maintenance, table history and matrices."""
