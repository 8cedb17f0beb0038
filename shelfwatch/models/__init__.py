"""Spark ML models of product names and prices."""
