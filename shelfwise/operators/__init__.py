"""DataFrame -> DataFrame operators, grouped by business domain."""
