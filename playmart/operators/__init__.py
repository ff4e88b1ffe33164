"""Domain-independent DataFrame operators for merges, joins, ordering and graphs."""
