"""Column-level helpers: exact rounding, repeatable draws, document ids, ordinals."""
