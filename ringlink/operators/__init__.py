"""Domain-agnostic DataFrame operators: skew-resistant joins, pair search and graph algorithms."""
