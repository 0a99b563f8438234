"""Declared schemas for all input tables, with columns in order.

There are no key constraints: any value may be null, rows and ids may be duplicated, and foreign keys may be unmatched.
"""

SCHEMAS: dict[str, dict[str, str]] = {
    # Restaurant and loyalty
    "purchases": {
        "customer_id": "string",
        "order_date": "date",
        "product_id": "bigint",
    },
    "menu": {"product_id": "bigint", "product_name": "string", "price": "int"},
    "members": {"customer_id": "string", "join_date": "date"},
    "load_rows": {
        "row_no": "bigint",
        "target_table": "string",
        "cells": "array<string>",
    },
    # Delivery
    "customer_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "pizza_id": "bigint",
        "exclusions": "string",
        "extras": "string",
        "order_time": "timestamp_ntz",
    },
    "runner_orders": {
        "order_id": "bigint",
        "runner_id": "bigint",
        "pickup_time": "string",
        "distance": "string",
        "duration": "string",
        "cancellation": "string",
    },
    "runners": {"runner_id": "bigint", "registration_date": "date"},
    "pizza_names": {"pizza_id": "bigint", "pizza_name": "string"},
    "pizza_recipes": {"pizza_id": "bigint", "toppings": "string"},
    "pizza_toppings": {"topping_id": "bigint", "topping_name": "string"},
    # Subscriptions
    "subscriptions": {
        "customer_id": "bigint",
        "plan_id": "bigint",
        "start_date": "date",
    },
    "subscription_plans": {"plan_id": "bigint", "plan_name": "string"},
    "plan_prices": {"plan_id": "bigint", "price_cents": "int", "billing_months": "int"},
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )
