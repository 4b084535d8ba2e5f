"""Column-level helpers: parsing, validation and rendering expressions."""
