"""Column-level building blocks: parsing, keys, rounding and business rules."""
