"""Food delivery: orders, couriers and ingredients.

Arguments named ``customer_orders`` and ``runner_orders`` are the raw feeds. ``items`` (one row per pizza) and ``runs``
(one row per delivery attempt) are the same feeds after :mod:`.cleaning`, and ``delivered`` is their
join, :func:`.orders.delivered_pizzas`.
"""
