"""Retail replenishment on Spark: from store orders and warehouse stock to supplier purchase orders."""

__version__ = "0.1.0"
