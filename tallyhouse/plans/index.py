"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.delivery import queries as delivery
from tallyhouse.plans.loyalty import queries as loyalty
from tallyhouse.plans.streams import queries as streams
from tallyhouse.plans.subscriptions import queries as subscriptions

_DOMAINS = {
    "loyalty": loyalty,
    "delivery": delivery,
    "subscriptions": subscriptions,
    "streams": streams,
}

# Keys have the form "<domain>/<query>", e.g. "delivery/speed".
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{domain}/{name}": query_fn
    for domain, module in _DOMAINS.items()
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}
