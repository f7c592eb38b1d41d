"""Domain-agnostic DataFrame operators: type coercion, joins, ranking and statistics."""
