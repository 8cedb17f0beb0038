"""PySpark jobs that build retail price history from shop catalogue pages."""
