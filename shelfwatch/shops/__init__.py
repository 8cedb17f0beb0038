"""Per-module extraction rules for locating product cards and parsing their fields."""
