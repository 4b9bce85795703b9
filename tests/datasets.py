"""Small test tables covering edge cases. All rows, including the malformed log lines, are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from math import inf, nan

import pyarrow.parquet as pq

from spendcast.models.trees import Node
from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources.tables import to_arrow_table, create_small_df, table_path

SCHEMAS = TABLE_SCHEMAS | {
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}
TRAINING_SCHEMA = (
    "customer_id bigint, recency double, frequency bigint, amount_sum double, amount_mean double, "
    "holdout_spend double, holdout_active int"
)
LAST_DAY = date(2023, 6, 30)
CUTOFF = date(2023, 4, 1)

# Customer 1 buys on the cutoff and has a zero-amount purchase after it, 2 is inactive for exactly 90 days,
# 3 has a same-day tie, 4 a duplicate line, 5 is new in the holdout, 6 has only an incomplete line and 7 a refund.
SMALL_LOG = """\
  007 20230105 2  20.00
003   20221115 3  30.00
003   20221115 1  10.00
003   20230320 1   5.00
003   20230630 1  40.00
001   20230401 1  12.50
001   20230402 1   0.00
002   20230101 1   8.00
004   20230102 1   9.00
004   20230102 1   9.00
005   20230510 2  50.00
006   20230210 1
007   20230415 1  15.00
007   20230420 1 -15.00
"""

LINES_BY_PARSE_STATUS = {
    "ok": [
        "\t 007\t20240229 \r -3  -0.5 \r",
        "999999999999999999 99991231 999999999999999999 9999999999999999.99",
        "0 15821010 -0 0",
    ],
    "blank": ["", " \t\r "],
    "extra_fields": ["1 20230101 1 1.00 note", "1 nonsense 1 1.00 " + "x " * 25_000],
    "bad_date": [
        "customer date quantity amount",
        "1 20230229 1 1.00",
        "1 19000229 1 1.00",
        "1 00000101 1 1.00",
        "1 2023011 1 1.00",
        "1 2023-01-01 1 x",
        "1 \N{FULLWIDTH DIGIT TWO}0230101 1 1.00",
        "NA 20231301",
    ],
    "bad_number": [
        "-1 20230101 1 1.00",
        "1234567890123456789 20230101 1 1.00",
        "1 20230101 1.0 1.00",
        "1 20230101 +1 1.00",
        "1 20230101 1 1.005",
        "1 20230101 1 .5",
        "1 20230101 1 1.",
        "1 20230101 1 1e3",
        "1 20230101 1 12345678901234567",
        "1 20230101 1\N{NO-BREAK SPACE}1.00",
        "1 20230101 1 1.00\N{LINE SEPARATOR}",
        "1 NA x",
        "\f",
        "1 20230101 1 Null",
    ],
    "incomplete": ["1", "1 20230101 1", "NA N/A NaN nan", "NULL 20230101 1 null"],
}


def write_tables(folder, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(rows, SCHEMAS[name]), table_path(folder, name))
    return str(folder)


def purchase(seq, customer_id, day, amount="1.00", quantity=1, days_late=0) -> tuple:
    loaded_at = datetime.combine(day or LAST_DAY, time(23, 59)) + timedelta(days_late)
    return (
        seq,
        customer_id,
        day,
        quantity,
        None if amount is None else Decimal(amount),
        loaded_at,
    )


def _generate_purchases(rng: random.Random) -> list[tuple]:
    # No purchases in February or on the cutoff day, so the recency reference date falls before the cutoff.
    days = [LAST_DAY - timedelta(days_ago) for days_ago in range(420)]
    days = [day for day in days if day.month != 2 and day != CUTOFF]
    amounts = ["9.99", "9.99", "0.10", "0.20", "-0.30", "0.00", "25.00", "310.45"]
    delays = [0, 0, 0, 70]
    rows = [
        (
            rng.randrange(1, 60),
            rng.choice(days),
            rng.choice(amounts),
            1,
            rng.choice(delays),
        )
        for _ in range(200)
    ]
    rows += [(2**40, rng.choice(days), rng.choice(amounts), 2, 0) for _ in range(110)]
    rows += rows[:5]
    rows += [
        (-4, LAST_DAY, "5.00", 1, -40),
        (61, CUTOFF - timedelta(1), "-7.01", -1, 1),
        (61, CUTOFF - timedelta(91), "0.00", 1, 92),
        (61, CUTOFF - timedelta(182), "0.00", 1, 0),
        *(
            (61, CUTOFF + timedelta(1), amount, 1, 0)
            for amount in ("0.10", "0.20", "-0.30")
        ),
        (62, CUTOFF - timedelta(91), "3.00", 1, 0),
        (63, CUTOFF - timedelta(90), "3.00", 1, 200),
        (None, LAST_DAY + timedelta(9), "1.00", 1, 0),
        (1, LAST_DAY + timedelta(9), "1.00", None, 0),
        (64, CUTOFF, None, 1, 0),
        (65, None, "1.00", 1, 0),
    ]
    rng.shuffle(rows)
    return [purchase(3 * i, *row) for i, row in enumerate(rows)]


def _tree(rng: random.Random, depth: int) -> dict[int, Node]:
    """Generate an unbalanced tree with non-contiguous node IDs, thresholds equal to data values, and unreachable leaves."""
    thresholds = {
        "recency": [-120.0, -90.0, -30.5, -10.0, 0.0],
        "frequency": [1.0, 2.0, 3.5, 50.0],
        "amount_sum": [0.0, 9.99, 40.0, 1000.0],
        "amount_mean": [-1.0, 3.0, 9.99, 25.0],
    }
    unused_ids = rng.sample(range(1, 500), 400)
    nodes = {}

    def build_subtree(node_no: int, remaining_depth: int) -> int:
        if remaining_depth == 0 or (node_no and rng.random() < 0.1):
            nodes[node_no] = Node(
                leaf_value=rng.randrange(-96, 96) / 64, cover=rng.randrange(1, 50)
            )
        else:
            feature = rng.choice(list(thresholds))
            left = unused_ids.pop()
            right = unused_ids.pop()
            cover = build_subtree(left, remaining_depth - 1) + build_subtree(
                right, remaining_depth - 1
            )
            threshold = rng.choice(thresholds[feature])
            gain = rng.choice([2.0, 4.0])
            nodes[node_no] = Node(feature, threshold, left, right, 0.0, gain, cover)
        return nodes[node_no].cover

    build_subtree(0, depth)
    return nodes


def _generate_models(rng: random.Random) -> dict[str, list[tuple]]:
    depths = {
        (9, "spend"): [3, 0, 7, 2],
        (7, "purchase"): [2, 3, 1],
        (3, "spend"): [0],
        (5, "purchase"): [1, 1],
    }
    nodes = [
        (model_id, tree_no, node_no, *node)
        for (model_id, _), tree_depths in depths.items()
        for tree_no, depth in enumerate(tree_depths)
        for node_no, node in _tree(rng, depth).items()
    ]
    rng.shuffle(nodes)
    return {
        "saved_models": [
            (model_id, kind, -1.25, 0.3, LAST_DAY - timedelta(model_id))
            for model_id, kind in depths
        ],
        "model_nodes": [(node_id, *node) for node_id, node in enumerate(nodes)],
    }


def _scores(rng: random.Random) -> list[tuple]:
    spends = [-1.5, 0.0, -0.0, 30.0, 30.0, 42.25, 7.0, None, nan, inf]
    probabilities = [
        0.0,
        0.05,
        0.15,
        0.19,
        0.2,
        0.2,
        0.3,
        0.7,
        1.0,
        1.5,
        -0.1,
        None,
        nan,
    ]
    run_dates = [
        date(2020, 1, 1),
        date(2023, 2, 20),
        date(2023, 3, 1),
        CUTOFF,
        date(2023, 6, 1),
    ]
    rows = [
        (
            customer_id,
            run_date,
            rng.choice(spends),
            rng.choice(probabilities),
            datetime(2024, 1, 1) - timedelta(i),
        )
        for i, run_date in enumerate(run_dates)
        for customer_id in [*rng.sample(range(1, 60), 50), 2**40, 777]
    ]
    rows += [
        (customer_id, CUTOFF, 1.0, 0.1, datetime(2024, 1, 1))
        for customer_id in (61, 62, 63)
    ]
    return [*rows, *rows[::7], (1, date(2023, 3, 15), nan, 0.5, datetime(2023, 1, 1))]


def _generate_requests(rng: random.Random) -> list[tuple]:
    values = [-90.0, -10.0, -3.0, 0.0, -0.0, 2.0, 2.5, 9.99, 12.0, 25.0, 1e300] * 3 + [
        None,
        nan,
        inf,
        -inf,
    ]
    rows = [
        (
            request_id,
            rng.choice([1, 1, 1, 2, 3, request_id, None]),
            datetime(2023, 3, 26) + timedelta(minutes=30 * rng.randrange(8)),
            rng.choice([-1, 0, 1, 1, 1, 5]),
            *rng.choices(values, k=4),
        )
        for request_id in range(10, 130)
    ]
    rows += (
        rows[::5]
        + [(500, 2, datetime(2023, 3, 25, 23, 59, 59), 1, -3.0, 2.0, 20.0, 10.0)] * 70
    )
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, refunds, late data, boundary values and a hot key (a third of the rows)."""
    rng = random.Random(7)
    prices = [
        1.005,
        2.675,
        -2.675,
        0.125,
        0.0,
        1234.5,
        0.004999,
        None,
        nan,
        inf,
        1e16,
        -1e16,
    ]
    timestamps = [
        datetime(2023, 1, 1, 23, 59, 59),
        datetime(2023, 3, 1),
        datetime(2023, 8, 1, 0, 0, 1),
        None,
    ]
    sales = [
        (rng.choice([1, 2, 3, None]), price, ts)
        for price in prices
        for ts in timestamps
    ]
    event_types = ["purchase", "purchase", "purchase", "Purchase", "purchase ", None]
    lines = SMALL_LOG.splitlines() + [
        line for lines in LINES_BY_PARSE_STATUS.values() for line in lines
    ]
    return {
        "purchases": _generate_purchases(rng),
        "purchase_log": [(2 * i + 1, line) for i, line in enumerate(lines)],
        "past_scores": _scores(rng),
        "form_requests": _generate_requests(rng),
        "watchlist": [
            (2**40, None),
            (2**40, CUTOFF),
            (None, CUTOFF),
            (3, CUTOFF),
            (3, CUTOFF),
            (777, None),
        ],
        "orders": [(key, *sale) for key, sale in enumerate(sales)],
        "events": [
            (key // 2, ts, user, rng.choice(event_types), price)
            for key, (user, price, ts) in enumerate(sales)
        ],
        **_generate_models(rng),
    }


def make_empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in SCHEMAS} | _generate_models(random.Random(7))


def make_synthetic_training_df(spark, num_customers: int = 1500, seed: int = 1):
    """Build training data in which recent customers return (with 10% label noise) and spend their mean amount."""
    rng, rows = random.Random(seed), []
    for customer_id in range(num_customers):
        recency = -rng.randrange(150)
        frequency = rng.randrange(1, 12)
        mean = rng.randrange(5, 200)
        active = (recency > -60) != (rng.random() < 0.1)
        rows.append(
            (
                customer_id,
                recency,
                frequency,
                mean * frequency,
                mean,
                mean * active,
                int(active),
            )
        )
    return create_small_df(spark, rows, TRAINING_SCHEMA)
