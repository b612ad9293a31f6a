"""Net requirement, order quantity and line value calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from restockery.schemas import MONEY

# Supplier systems receive this exact text in every purchase order item.
NET_REQUIREMENT_FORMULA = "max(0, demand + safety_stock - available_stock)"


def net_requirement(demand: Column, safety_stock: Column, stock: Column) -> Column:
    """Return the additional units needed to cover demand and safety stock. Negative stock increases the requirement."""
    return F.greatest(demand + safety_stock - stock, F.lit(0))


def round_up_to_pack_size(units: Column, pack_size: Column) -> Column:
    """Round ``units`` up to a multiple of ``pack_size``, which must be positive."""
    return units + F.pmod(-units, pack_size)


def quantity_to_order(
    requirement: Column, pack_size: Column, min_order_qty: Column
) -> Column:
    """Round ``requirement`` up to whole packs and apply the minimum order quantity. Return 0 if nothing is needed.

    The minimum applies last, so packs of 6 with a minimum of 10 give an order of 10.
    """
    return F.when(
        requirement > 0,
        F.greatest(round_up_to_pack_size(requirement, pack_size), min_order_qty),
    ).otherwise(0)


def line_value(unit_price: Column, units: Column) -> Column:
    """Return the exact monetary value of ``units``, or null if the price is null."""
    return (unit_price * units).cast(MONEY)


def format_calculation(demand: Column, safety_stock: Column, stock: Column) -> Column:
    """Format the ``net_requirement`` calculation with its values, such as ``max(0, 43 + 10 - 50) = 3``."""
    requirement = net_requirement(demand, safety_stock, stock)
    return F.format_string(
        "max(0, %d + %d - %d) = %d", demand, safety_stock, stock, requirement
    )


def format_explanation(
    demand: Column, safety_stock: Column, free_stock: Column
) -> Column:
    """Build a struct of the formula, its operands and the calculation. Available stock here is net of reservations."""
    return F.struct(
        F.lit(NET_REQUIREMENT_FORMULA).alias("formula"),
        demand.alias("demand"),
        safety_stock.alias("safety_stock"),
        free_stock.alias("available_stock"),
        format_calculation(demand, safety_stock, free_stock).alias("calculation"),
    )
