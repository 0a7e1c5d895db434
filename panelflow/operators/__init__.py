"""DataFrame operators: table shaping, per-entity windows, aggregates and data-quality checks."""
