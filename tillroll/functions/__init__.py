"""Column-level helpers: null-safe arithmetic, text keys and calendar features."""
