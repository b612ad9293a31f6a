"""Purchasing, transfer and allocation planning: the replenishment plan and its variants."""
