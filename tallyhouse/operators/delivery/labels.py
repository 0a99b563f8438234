"""Kitchen labels such as ``Comet - Exclude Leek - Extra Fig, Plum``."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.text import list_ids
from tallyhouse.operators.joins import list_join, skew_join
from tallyhouse.operators.relational import collect_at_most, filter_not_null

# Label prefix for each topping list column.
LABEL_PREFIXES = {"exclusions": " - Exclude ", "extras": " - Extra "}


def item_labels(
    items: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
    max_inline_toppings: int = 500,
) -> DataFrame:
    """Build a label per ordered pizza, null if it has no pizza name. Toppings keep list order, skipping unnamed ones.

    A topping table of at most ``max_inline_toppings`` rows is collected and inlined in the query plan, so that labels
    are built per row without shuffling the feed. A larger table is joined.
    """
    toppings = filter_not_null(pizza_toppings, "topping_id", "topping_name")
    inline_toppings = collect_at_most(toppings, max_inline_toppings)
    labelled, parts = items, []
    for column, prefix in LABEL_PREFIXES.items():
        names_col = f"{column}_names"
        if inline_toppings is None:
            name_lookup = _lookup_names_by_join(items, column, toppings, names_col)
            labelled = skew_join(labelled, name_lookup, column, how="left", probe=items)
        else:
            labelled = labelled.withColumn(
                names_col, _lookup_names_inline(F.col(column), inline_toppings)
            )
        parts.append(
            F.when(
                F.array_size(names_col) > 0,
                F.concat(F.lit(prefix), F.array_join(names_col, ", ")),
            )
        )
    pizzas = pizza_names.groupBy("pizza_id").agg(
        F.min("pizza_name").alias("pizza_name")
    )
    label = F.concat("pizza_name", F.concat_ws("", *parts))
    return list_join(labelled, pizzas, "pizza_id", "left").select(
        "order_id", "customer_id", "pizza_id", "order_time", label.alias("order_item")
    )


def _lookup_names_inline(id_list: Column, toppings: list[Row]) -> Column:
    # Sort descending so that the dict, which keeps the last value per key, holds the minimum name for each id.
    names_by_id = dict(
        sorted(((row.topping_id, row.topping_name) for row in toppings), reverse=True)
    )
    name_map = F.map_from_arrays(
        F.lit(list(names_by_id)).cast("array<bigint>"),
        F.lit(list(names_by_id.values())).cast("array<string>"),
    )
    names = F.transform(
        list_ids(id_list), lambda topping_id: F.try_element_at(name_map, topping_id)
    )
    return F.when(id_list != "", F.array_compact(names))


def _lookup_names_by_join(
    items: DataFrame, column: str, toppings: DataFrame, names_col: str
) -> DataFrame:
    names_by_id = toppings.groupBy("topping_id").agg(
        F.min("topping_name").alias("topping_name")
    )
    id_lists = items.select(column).distinct()
    exploded = id_lists.select(
        column, F.posexplode(list_ids(F.col(column))).alias("position", "topping_id")
    )
    return (
        list_join(exploded, names_by_id, "topping_id")
        .groupBy(column)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "topping_name")))[
                "topping_name"
            ].alias(names_col)
        )
    )
