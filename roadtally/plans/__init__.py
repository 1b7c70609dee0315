"""DataFrame query plans, grouped by subject. Each `.sql` file holds the equivalent DuckDB query."""
