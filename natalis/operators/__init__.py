"""DataFrame operators: reshaping, joins, summaries, ranks and tests."""
