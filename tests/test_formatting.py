import random

from pyspark.sql import functions as F

from spendcast.functions.formatting import format_currency, format_percent
from spendcast.sources.tables import create_small_df


def texts(spark, formatter, values):
    df = create_small_df(spark, [(value,) for value in values], "value double")
    return [text for (text,) in df.select(formatter(F.col("value"))).collect()]


def test_currency_examples(spark):
    values = [1234.5, -3.456, 0.125, 2.675, -0.001, None]
    assert texts(spark, format_currency, values) == [
        "$1,234.50",
        "$-3.46",
        "$0.12",
        "$2.67",
        "$-0.00",
        None,
    ]


def test_currency_matches_python_at_half_cent_boundaries(spark):
    rng = random.Random(0)
    values = [step / 1000 for step in range(-3000, 3000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 13) for _ in range(3000)]
    assert texts(spark, format_currency, values) == [
        f"${value:,.2f}" for value in values
    ]


def test_percent_matches_python(spark):
    values = [step / 20_000 for step in range(20_001)]
    assert texts(spark, format_percent, values) == [f"{value:.2%}" for value in values]
