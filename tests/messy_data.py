"""Small tables that are dense with edge cases: nulls, duplicates, ties, boundary values and malformed strings.

All values, including the corrupted ones, are synthetic. IDs have low cardinality, so that every join is
many-to-many and most dates have ties.
"""

import random
from datetime import date, datetime, timedelta

NULL_LIKE_VALUES = [None, "", " ", "null", "NULL", "Null  "]
TOPPING_ID_LISTS = [
    *(
        "1",
        "2",
        "1, 2",
        "2,1",
        "01",
        " 1",
        "1 ",
        "+2",
        "-3",
        "-0",
        "0",
        "3,3",
        "1,,2,",
        "4, 5",
        "99",
        "2 , x",
    ),
    *(
        " null",
        "no salt",
        "1;2",
        "1.0",
        "\t1",
        "1\n",
        "١",
        ",",
        "9" * 25,
        "0" * 25 + "4",
        "6, 1",
        "6",
    ),
]
DISTANCES = [
    *(
        "4.3km",
        "4.3 KM",
        "4",
        " 12.25  km ",
        "0",
        "0.0km",
        "8.125",
        "1.005",
        "007.50",
        "8.1249999",
        "20km",
    ),
    *(
        "4.",
        ".5",
        "4,3 km",
        "-4",
        "1e3",
        "km",
        "4kmkm",
        "4km\n",
        "4 miles",
        "٤",
        " null",
        "9" * 400,
    ),
]
DURATIONS = [
    *(
        "17 minutes",
        "17mins",
        "1 minute",
        "10",
        " 25  MINS ",
        "0",
        "007",
        "40minutes",
        "2147483647",
    ),
    *("2147483648", "17 min", "1h 5m", "-5", "+5", "12.5", "mins", "17\t", " null"),
]
INVALID_TIMESTAMPS = [
    *(
        "2021-02-30 19:05:00",
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "2021-03-01 24:00:00",
        "pending",
    ),
    *(
        "2021-03-01 10:00:60",
        "2021-03-01T10:00:00",
        "2021-3-1 10:00:00",
        "2021-03-01",
        "2021-03-01 10:00:00.5",
    ),
]
CANCELLATION_REASONS = [
    "Kitchen closed",
    "kitchen closed ",
    " null",
    "null address",
    "0",
    'said "later",\nleft 🚲',
    "\t",
]
CUSTOMER_IDS = [
    None,
    "",
    "HOUSE",
    "HOUSE",
    "HOUSE",
    "house",
    "A ",
    "gäst",
    *(f"C{i}" for i in range(30)),
]
DATE_CELLS = [
    *(
        None,
        "2021-01-07",
        "2021-01-08",
        "2020-12-30",
        " 2020-02-29 ",
        "2021-02-29",
        "2021-1-7",
        "0000-01-01",
    ),
    *("07/01/2021", "2021-01-07 10:00", "2021-01-07\n", "null", ""),
]
NUMBER_CELLS = [
    None,
    "1",
    "2",
    " 3 ",
    "+4",
    "-5",
    "007",
    "2147483648",
    "9223372036854775808",
    "1.0",
    "1O",
    "",
    "\t1",
]

MENU = [
    *[
        (1, "sushi", 10),
        (1, "sushi boat", 30),
        (2, "Sushi", 15),
        (3, "ramen", 12),
        (3, "ramen", 12),
        (4, None, 7),
    ],
    *[
        (5, 'the "big",\nplate ', None),
        (6, "", 0),
        (7, "sushi", 2_000_000_000),
        (8, "unsold", 5),
        (None, "ghost", 9),
    ],
    (9, "refund", -20),
]
PIZZA_NAMES = [
    (1, "Comet"),
    (1, "COMET"),
    (2, "Comet"),
    (3, None),
    (4, "Forêt 🔥"),
    (4, "Forêt ～"),
    (None, "Ghost"),
]
PIZZA_RECIPES = [
    (1, "1, 2, 1"),
    (1, "3,2"),
    (2, "4, x, 99, -3,"),
    (3, "5"),
    (4, ""),
    (4, None),
    (7, "1"),
    (None, "2"),
]
PIZZA_TOPPINGS = [
    *[
        (0, "Air"),
        (1, "Fig"),
        (1, "fig"),
        (2, "Salt, Lime"),
        (3, "Leek"),
        (3, "Leek"),
        (-3, "Ají"),
        (4, "Plum"),
    ],
    *[(5, None), (6, ""), (8, "Unused"), (None, "Ghost")],
]
PLANS = [
    *[
        (0, "trial"),
        (0, "trial"),
        (1, "basic monthly"),
        (2, "pro monthly"),
        (3, "pro annual"),
        (4, "churn"),
    ],
    *[(4, "left"), (5, None), (6, "Trial"), (7, "never chosen"), (None, "churn")],
]
PRICES = [
    *[
        (0, 0, 1),
        (1, 990, 1),
        (1, 990, 1),
        (1, 990, 3),
        (2, 1990, 1),
        (2, 2001, 2),
        (2, 9999, 0),
        (3, 19900, 12),
    ],
    *[
        (4, None, None),
        (5, 2**31 - 1, 2**31 - 1),
        (6, 1, 3),
        (6, -5, 1),
        (9, 500, 1),
        (None, 100, 1),
    ],
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        **_generate_restaurant_tables(rng),
        **_generate_delivery_tables(rng),
        **_generate_subscription_tables(rng),
    }
    for name in (
        "purchases",
        "members",
        "customer_orders",
        "runner_orders",
        "runners",
        "subscriptions",
    ):
        rows = tables[name]
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return tables


def _generate_date(
    rng: random.Random, base_date: date, day_offsets: list[int]
) -> date | None:
    if rng.random() < 0.03:
        return None
    return base_date + timedelta(rng.choice(day_offsets) + rng.choice([-1, 0, 0, 1]))


def _generate_restaurant_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_event_date() -> date | None:
        return _generate_date(
            rng, date(2021, 1, 1), [-180, -90, -2, 0, 3, 6, 7, 30, 89, 365, 371]
        )

    def generate_cells(target: str | None) -> list[str | None] | None:
        customer_id = rng.choice([*CUSTOMER_IDS, "NEW1", "NEW2"])
        event_date = rng.choice(DATE_CELLS)
        product_id = rng.choice(NUMBER_CELLS)
        menu_row = [
            product_id,
            rng.choice([None, " soup ", "null"]),
            rng.choice(NUMBER_CELLS),
        ]
        row = {"menu": menu_row, "members": [customer_id, event_date]}.get(
            target, [customer_id, event_date, product_id]
        )
        return rng.choice([None, [], row[:-1], [*row, None], *[row] * 16])

    target_tables = rng.choices(
        [*["purchases", "members", "menu"] * 5, "Members", "vouchers", "", None], k=400
    )
    return {
        "purchases": [
            (
                rng.choice(CUSTOMER_IDS),
                generate_event_date(),
                rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 9, 99]),
            )
            for _ in range(400)
        ],
        "menu": MENU,
        "members": [
            (rng.choice([*CUSTOMER_IDS[:28], "IDLE"]), generate_event_date())
            for _ in range(36)
        ],
        "load_rows": [
            (3 * i, target, generate_cells(target))
            for i, target in enumerate(target_tables)
        ],
    }


def _generate_delivery_tables(rng: random.Random) -> dict[str, list[tuple]]:
    # The second timestamp falls just before the North American daylight saving time (DST) gap.
    base_times = [
        "2021-01-31 23:30",
        "2021-03-14 01:45",
        "2021-04-02 12:00",
        "2021-12-31 23:00",
        "2022-06-03 18:00",
    ]
    order_times = {
        order_id: datetime.fromisoformat(rng.choice(base_times))
        for order_id in [None, *range(120)]
    }

    def generate_order_id(start: int, stop: int) -> int | None:
        return rng.choice([None, 50, 50, *rng.choices(range(start, stop), k=17)])

    def generate_timestamp(order_id: int | None) -> datetime:
        return order_times[order_id] + timedelta(
            seconds=rng.choice([-90, 0, 0, 0, 50, 605, 1830, 3599, 7200, 7201, 90_000])
        )

    def generate_customer_order() -> tuple:
        order_id = generate_order_id(0, 100)
        topping_lists = (
            rng.choice(rng.choice([NULL_LIKE_VALUES, TOPPING_ID_LISTS]))
            for _ in range(2)
        )
        order_time = None if rng.random() < 0.06 else generate_timestamp(order_id)
        return (
            order_id,
            rng.choice([None, *range(25)]),
            rng.choice([None, 1, 2, 3, 4, 7]),
            *topping_lists,
            order_time,
        )

    def generate_runner_order() -> tuple:
        order_id = generate_order_id(15, 120)
        messy_pickup_times = [
            rng.choice(NULL_LIKE_VALUES),
            rng.choice(INVALID_TIMESTAMPS),
            f" {generate_timestamp(order_id)} ",
        ]
        pickup_time = rng.choice(
            messy_pickup_times + [str(generate_timestamp(order_id))] * 5
        )
        measures = (
            rng.choice(raw_values + raw_values[:8] * 2 + NULL_LIKE_VALUES)
            for raw_values in (DISTANCES, DURATIONS)
        )
        return (
            order_id,
            rng.choice([None, *range(10)]),
            pickup_time,
            *measures,
            rng.choice(NULL_LIKE_VALUES * 4 + CANCELLATION_REASONS),
        )

    signup_offsets = [-400, -8, 0, 7, 14, 363, 365, 371, 1095]
    return {
        "customer_orders": [generate_customer_order() for _ in range(400)],
        "runner_orders": [generate_runner_order() for _ in range(300)],
        "runners": [
            (
                rng.choice([None, *range(3, 20)]),
                _generate_date(rng, date(2021, 1, 1), signup_offsets),
            )
            for _ in range(40)
        ],
        "pizza_names": PIZZA_NAMES,
        "pizza_recipes": PIZZA_RECIPES,
        "pizza_toppings": PIZZA_TOPPINGS,
    }


def _generate_subscription_tables(rng: random.Random) -> dict[str, list[tuple]]:
    day_offsets = [-366, -300, -90, -60, -45, -30, -7, 0, 30, 90, 200]
    customer_ids = [None, None, *[7] * 12, *range(70)]
    plan_ids = [None, 0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 9, -1]
    plan_changes = [
        (
            rng.choice(customer_ids),
            rng.choice(plan_ids),
            _generate_date(rng, date(2020, 12, 31), day_offsets),
        )
        for _ in range(500)
    ]
    return {
        "subscriptions": plan_changes,
        "subscription_plans": PLANS,
        "plan_prices": PRICES,
    }
