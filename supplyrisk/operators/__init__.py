"""DataFrame operators: scoring, analyst queries, reports and data-quality checks."""
