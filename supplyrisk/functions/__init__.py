"""Column-level helpers: exact fixed-point arithmetic and rule-based labels."""
