"""Table operators: summaries, filters, joins, splits, combination search."""
