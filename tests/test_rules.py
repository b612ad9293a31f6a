"""Test ordering rules against hand-calculated cases and invariants that hold for any dataset."""

import uuid
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from restockery.definitions import load_sql_definition
from restockery.plans.inputs import PlanningInputs
from restockery.plans.open_orders import replenishment_net_of_open_orders
from restockery.plans.replenishment import (
    audit_rows,
    build_plan,
    order_lines,
    replenishment_orders,
)
from restockery.plans.stock_rules import all_warehouses, last_known, one_warehouse
from restockery.plans.transfers import warehouse_transfers
from restockery.policy import Policy
from tests.support import (
    to_multiset,
    count,
    create_data_folder,
    connect_duckdb,
    safety_level,
    line,
    link,
    product,
    collect_rows,
    settings,
    sourced_master_data,
    supplier,
)


class OrderRuleCase(NamedTuple):
    """``stock`` is (available, reserved, safety), or None for a SKU without a stock row."""

    demand: int
    stock: tuple | None
    pack: int | None
    minimum: int | None
    net_demand: int
    quantity: int
    audited_net_demand: int


ORDER_RULE_CASES = {
    "exact pack": OrderRuleCase(52, None, 12, 1, 12, 12, 12),
    "rounded up to a pack": OrderRuleCase(51, None, 12, 1, 11, 12, 11),
    "the minimum decides": OrderRuleCase(43, None, 1, 10, 3, 10, 3),
    "the minimum breaks the pack": OrderRuleCase(41, None, 6, 10, 1, 10, 1),
    "low stock": OrderRuleCase(14, (3, 0, 10), 1, 1, 21, 21, 21),
    "low stock and a high minimum": OrderRuleCase(10, (5, 0, 10), 6, 48, 15, 48, 15),
    "just covered, so no minimum applies": OrderRuleCase(40, None, 6, 24, 0, 0, 0),
    "a reservation causes the order": OrderRuleCase(30, (50, 20, 10), 6, 1, 10, 12, 0),
    "more reserved than available": OrderRuleCase(5, (10, 30, 10), 12, 1, 35, 36, 5),
    "no reserved figure resets the order but not the audit": OrderRuleCase(
        45, (200, None, 5), 1, 1, 5, 5, 0
    ),
    "no available figure resets both": OrderRuleCase(45, (None, 7, 30), 1, 1, 5, 5, 5),
    "no pack size or minimum": OrderRuleCase(47, None, None, None, 7, 7, 7),
    "a pack of zero": OrderRuleCase(47, None, 0, 1, 7, 7, 7),
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Return order lines and audit rows keyed by case name, which is also the SKU ID."""
    stock_by_sku = {
        name: case.stock for name, case in ORDER_RULE_CASES.items() if case.stock
    }
    data_dir = create_data_folder(
        tmp_path_factory.mktemp("cases"),
        orders_raw=[line(name, case.demand) for name, case in ORDER_RULE_CASES.items()],
        stock_raw=[
            count(name, available, reserved)
            for name, (available, reserved, _) in stock_by_sku.items()
        ],
        safety_stock=[
            safety_level(name, safety) for name, (_, _, safety) in stock_by_sku.items()
        ],
        products=[
            product(name, "13.78", case.pack, case.minimum)
            for name, case in ORDER_RULE_CASES.items()
        ],
        suppliers=[supplier()],
        product_supplier=map(link, ORDER_RULE_CASES),
    )
    plan = build_plan(PlanningInputs.load(spark, data_dir))
    return [
        {row.sku_id: row for row in df.collect()}
        for df in (order_lines(plan), audit_rows(plan))
    ]


@pytest.mark.parametrize("name", ORDER_RULE_CASES)
def test_order_rules_match_hand_calculated_cases(worked, name):
    lines_by_sku, audit_by_sku = worked
    case = ORDER_RULE_CASES[name]
    assert (audit_by_sku[name].net_demand, audit_by_sku[name].final_order_quantity) == (
        case.audited_net_demand,
        case.quantity,
    )
    if case.quantity:
        assert (lines_by_sku[name].net_demand, lines_by_sku[name].order_quantity) == (
            case.net_demand,
            case.quantity,
        )
        assert lines_by_sku[name].total_price == Decimal("13.78") * case.quantity
    else:
        assert name not in lines_by_sku


@pytest.mark.parametrize(
    ("rule", "stock_of_a", "stock_of_b"),
    [(one_warehouse, 5, 50), (all_warehouses, 105, 50), (last_known, 5, 8)],
)
def test_stock_rules(spark, tmp_path, rule, stock_of_a, stock_of_b):
    stock_counts = [
        count("A", 100, warehouse="W1"),
        count("A", 5, warehouse="W2"),
        count("A", 5, warehouse="W2"),
        count("B", 8, day="2024-01-01"),
        count("B", 900, day="2025-12-03"),
    ]
    data_dir = create_data_folder(
        tmp_path,
        orders_raw=[line("A"), line("B")],
        stock_raw=stock_counts,
        **sourced_master_data("A", "B")
    )
    plan = build_plan(PlanningInputs.load(spark, data_dir), stock_rule=rule)
    assert collect_rows(plan, "sku_id", "available_stock") == to_multiset(
        ("A", stock_of_a), ("B", stock_of_b)
    )


def test_policy_overrides_defaults(spark, tmp_path):
    master_data = {
        "products": [product(pack=None, minimum=None)],
        "product_supplier": [link(lead_time=None)],
    }
    data_dir = create_data_folder(
        tmp_path, orders_raw=[line(quantity=4)], suppliers=[supplier()], **master_data
    )
    policy = Policy(
        fallback_available=3,
        fallback_reserved=1,
        safety_stock=5,
        pack_size=4,
        lead_time_days=2,
    )
    lines_df = order_lines(build_plan(PlanningInputs.load(spark, data_dir), policy))
    assert collect_rows(
        lines_df, "net_demand", "order_quantity", "lead_time_days"
    ) == to_multiset((7, 8, 2))


def test_audit_keeps_unsourced_demand_and_supports_top_n(spark, tmp_path):
    lines = [
        line("A", 3),
        line("A", -3),
        line("B", 60),
        line("C", 2),
        line("D", 2),
        line("", 99),
        line(None, 99),
    ]
    plan = build_plan(
        PlanningInputs.load(
            spark,
            create_data_folder(tmp_path, orders_raw=lines, **sourced_master_data("A")),
        )
    )
    assert collect_rows(
        audit_rows(plan), "sku_id", "final_order_quantity"
    ) == to_multiset(("B", 0), ("C", 0), ("D", 0))
    assert collect_rows(audit_rows(plan, top=2), "sku_id") == to_multiset(
        ("B",), ("C",)
    )


def test_duplicate_safety_stock_rows_do_not_duplicate_order(spark, tmp_path):
    tables = {
        "orders_raw": [line()],
        "stock_raw": [count()],
        "safety_stock": [safety_level(units=4), safety_level(units=6)],
    }
    lines_df = replenishment_orders(
        spark, create_data_folder(tmp_path, **tables, **sourced_master_data("A"))
    )
    assert collect_rows(lines_df, "net_demand") == to_multiset((7,))


def test_order_lines_have_unique_ids_and_are_independent_of_execution_plan(
    spark, small_dir
):
    lines = replenishment_orders(spark, small_dir).collect()
    assert len({uuid.UUID(row.order_id) for row in lines}) == len(lines) > 0
    with settings(
        spark,
        shuffle__partitions="3",
        autoBroadcastJoinThreshold="-1",
        adaptive__enabled="false",
    ):
        assert collect_rows(replenishment_orders(spark, small_dir)) == to_multiset(
            *map(tuple, lines)
        )


def test_open_orders_match_daily_simulation(spark, any_dir):
    net_demand_sql = load_sql_definition("needs_with_terms")
    orders_by_sku, expected = defaultdict(list), []
    for day, sku, supplier_id, net_demand, pack_size, min_quantity, lead_time in (
        connect_duckdb(any_dir).sql(net_demand_sql).fetchall()
    ):
        on_order = sum(
            units for due_date, units in orders_by_sku[sku] if due_date > day
        )
        quantity = (
            max(-((on_order - net_demand) // pack_size) * pack_size, min_quantity)
            if net_demand > on_order
            else 0
        )
        orders_by_sku[sku].append((day + timedelta(lead_time), quantity))
        expected.append((day, sku, supplier_id, net_demand, on_order, quantity))
    assert any(row[-1] == 0 for row in expected)
    assert collect_rows(
        replenishment_net_of_open_orders(spark, any_dir)
    ) == to_multiset(*expected)


def test_transfers_allocate_largest_surplus_to_largest_deficit_first(spark, tmp_path):
    free_stock = {"W1": 17, "W2": 13, "W3": 5, "W4": 6, "W5": 6, "W6": 10}
    data_dir = create_data_folder(
        tmp_path,
        stock_raw=[
            count("A", units, warehouse=name) for name, units in free_stock.items()
        ],
    )
    transfers = collect_rows(
        warehouse_transfers(spark, data_dir),
        "from_warehouse",
        "to_warehouse",
        "quantity",
    )
    assert transfers == to_multiset(
        ("W1", "W3", 5), ("W1", "W4", 2), ("W2", "W4", 2), ("W2", "W5", 1)
    )
