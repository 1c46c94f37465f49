import math
import random
import unicodedata
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from rentledger.functions.dates import month_index, month_from_index
from rentledger.functions.draws import sample_distinct_ints, seeded_hash, bernoulli
from rentledger.functions.money import safe_divide, rounded_product, total
from rentledger.functions.returns import monthly_log_return
from rentledger.functions.text import normalize_name
from rentledger.period import Period
from tests.support import plain_name, solve_rate_by_bisection, format_rows


def test_period_parses_to_whole_months():
    assert Period.parse("2024") == Period(date(2024, 1, 1), date(2024, 12, 31))
    assert Period.parse("2024-02").end == date(2024, 2, 29)
    assert Period.parse("2024-12:2025-01").months == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    assert Period.parse(str(Period.years(2021, 2024))) == Period.parse("2021:2024")


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2024-01-02", "2024-01-31"),
        ("2024-02-01", "2024-02-28"),
        ("2024-03-01", "2024-01-31"),
    ],
)
def test_period_rejects_partial_months_and_reversed_ranges(start, end):
    with pytest.raises(ValueError, match="whole months"):
        Period(date.fromisoformat(start), date.fromisoformat(end))


def test_month_index_is_consecutive_and_round_trips(spark):
    dates_df = spark.createDataFrame(
        [(date(1969, 12, 31),), (date(1970, 1, 1),)], "day date"
    )
    indexed_df = dates_df.select(month_index("day").alias("n"))
    assert format_rows(indexed_df, "n", month_from_index("n")) == [
        "-1 1969-12-01",
        "0 1970-01-01",
    ]
    leap_day = date(2024, 2, 29)
    assert dates_df.select(month_index(leap_day) == month_index(lit(leap_day))).first()[
        0
    ]


def test_rounded_product_rounds_half_away_from_zero(spark):
    amounts = [(Decimal(text),) for text in ("1000.05", "-1000.05", "1000.04", "0.04")]
    df = spark.createDataFrame(amounts, "amount decimal(14,2)")
    fees = format_rows(df, rounded_product("amount", Decimal("0.1")))
    assert fees == ["-100.01", "0.00", "100.00", "100.01"]


def test_empty_total_is_zero_and_division_by_zero_is_null(spark):
    empty_total = total("id", where=col("id") < 0)
    assert format_rows(
        spark.range(3).agg(empty_total, safe_divide(total("id"), empty_total))
    ) == ["0.00 None"]


def test_seeded_hashes_are_independent_across_seeds_and_purposes(spark):
    hash_cols = [
        seeded_hash(1, "a", "id"),
        seeded_hash(2, "a", "id"),
        seeded_hash(1, "b", "id"),
    ]
    flags_df = spark.range(8000).select(
        [bernoulli(hash_col, 0.5) for hash_col in hash_cols]
    )
    counts = Counter(map(tuple, flags_df.collect()))
    assert len(counts) == 8
    assert all(850 < count < 1150 for count in counts.values())


def test_bernoulli_probability_bounds(spark):
    hash_col = seeded_hash(1, "a", "id")
    assert (
        spark.range(1000)
        .filter(bernoulli(hash_col, 0) | ~bernoulli(hash_col, 1))
        .isEmpty()
    )
    with pytest.raises(ValueError, match="probability"):
        bernoulli(hash_col, 1.5)


def test_sample_distinct_ints_is_uniform_over_permutations(spark):
    samples_df = spark.range(12_000).select(
        sample_distinct_ints(seeded_hash(1, "a", "id"), 3, 4)
    )
    counts = Counter(tuple(row[0]) for row in samples_df.collect())
    assert all(
        len(set(choice)) == 3 and set(choice) <= {0, 1, 2, 3} for choice in counts
    )
    assert len(counts) == 24
    assert all(400 < count < 600 for count in counts.values())


def test_normalize_name_matches_python_reference(spark):
    # Synthetic names cover precomposed and combining accents, ligatures, non-Latin scripts
    # and Unicode whitespace.
    alphabet = "aZçÃéİßﬁøŁ한がДёǅ🏠-." + "̧́⃝ा" + " \t\n\r\x0b\x85\xa0  "
    rng = random.Random(3)
    names = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]
    names += [unicodedata.normalize("NFD", "Conceição") * 500]
    df = spark.createDataFrame([(name,) for name in [*names, None]], "name string")
    for name, normalized in df.select("name", normalize_name("name")).collect():
        assert normalized == plain_name(name or "")


@pytest.mark.parametrize(
    ("price", "receipts"),
    [
        (100.0, [(12, 110.0)]),
        (100.0, [(1, 50.0), (2, 50.0)]),
        (0.01, [(1, 1e12), (600, 0.01)]),
        (1e12, [(1, 0.000001), (12, 0.01)]),
        (1e5, [(1, 99999.99), (900, 0.01)]),
        (3e5, [(month, 1800.0) for month in range(1, 241)] + [(240, 1e5)]),
    ],
)
def test_monthly_log_return_matches_bisection(spark, price, receipts):
    schema = "price double, receipts array<struct<month: int, amount: double>>"
    df = spark.createDataFrame([(price, receipts)], schema)
    actual = df.select(monthly_log_return(col("price"), col("receipts"))).first()[0]
    assert math.isclose(
        actual, solve_rate_by_bisection(price, receipts), rel_tol=1e-12, abs_tol=1e-12
    )
