"""Default values that planning uses when data is missing."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Business defaults for missing stock counts and incomplete master data."""

    fallback_available: int = 50
    fallback_reserved: int = 0
    safety_stock: int = 10
    pack_size: int = 1
    min_order_quantity: int = 0
    lead_time_days: int = 7


DEFAULT_POLICY = Policy()
