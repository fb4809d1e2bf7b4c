"""Tests for scalar column functions against hand-computed expected values."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from starmart.functions import answers, measures, numbers, orders, text, times
from starmart.operators.frames import create_local_df

CASES = {
    text.null_if_missing: {
        "": None,
        "NA": None,
        "1.#QNAN": None,
        " NA": " NA",
        "na": "na",
    },
    text.strip_text: {
        "\t a b\xa0\u3000\n": "a b",
        "  ": "",
        "\u200ba": "\u200ba",
        None: None,
    },
    text.fold_text: {" Timed OUT\n": "timed out", "NA": "na"},
    text.clean_text: {" view ": "view", " nan ": None, " NaN": "NaN", " ": ""},
    text.words: {"Isn't CAFÉ no.1": ["isn", "t", "caf", "no"], "123": []},
    numbers.to_decimal: {
        " 12 ": Decimal("12.00"),
        "1e3": Decimal("1000.00"),
        "+.5": Decimal("0.50"),
        "4.": Decimal("4.00"),
        "2.675": Decimal("2.68"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "0" * 50 + "7": Decimal("7.00"),
        "99999999.994": Decimal("99999999.99"),
        "0e999": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        **dict.fromkeys(["99999999.995", "1e2147483647", "1e99999999999"]),
        **dict.fromkeys(["1,200", "5f", "inf", ".", "1e", "\x015", "٣", "", None]),
    },
    numbers.to_rounded_int: {
        "30.5": 31,
        "-30.5": -31,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "30 minutes": None,
    },
    numbers.to_truncated_int: {
        "24.9": 24,
        "-2.7": -2,
        "-.5": 0,
        "2.59e1": 25,
        "0." + "9" * 50: 0,
        "-2147483648.9": -2147483648,
        "2147483648": None,
        "old": None,
    },
    answers.agreement_score: {
        "Strongly agree": 5,
        "Agree": 4,
        "Disagree": 2,
        "Strongly disagree": 1,
        **dict.fromkeys(["Neutral", "Strongly Agree", " Agree", None], 3),
    },
    answers.yes_flag: {
        **dict.fromkeys([" YES ", "1", "True\xa0"], True),
        **dict.fromkeys(["Agree", "y", "1.0", "yeſ", None], False),
    },
    times.to_order_time: {
        "12:00 AM, March 04 2024": datetime(2024, 3, 4),
        "12:30 PM, March 04 2024": datetime(2024, 3, 4, 12, 30),
        " 1:5  pm,\tmarch 4 2024\n": datetime(2024, 3, 4, 13, 5),
        "02:30 AM, March 10 2024": datetime(2024, 3, 10, 2, 30),
        "1:05 PM, Sep 4 2024": None,
        "1:05 PM, February 30 2024": None,
        "00:05 PM, March 04 2024": None,
        "13:05 PM, March 04 2024": None,
    },
    times.to_event_time: {
        "2024-07-07": datetime(2024, 7, 7),
        "2024-07-07 18:00:26.959902": datetime(2024, 7, 7, 18, 0, 26, 959902),
        "2024-07-07T23:30:00-05:00": datetime(2024, 7, 7, 23, 30),
        "2024-03-10T02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500000),
        **dict.fromkeys(
            ["soon", "2024", "2024-07-07Z", "2024-07-07 24:00:00", "2023-02-29"]
        ),
    },
    times.to_review_time: {
        " 86400 ": datetime(1970, 1, 2),
        **dict.fromkeys(["1" * 11, "-1", "1.0"]),
    },
    orders.distance_km: {
        "3km": 3,
        "<1km": 1,
        "2.5 KM": Decimal("2.5"),
        "500m": 500,
        "1-2km": 12,
        **dict.fromkeys(["far", "1.2.3", "9" * 13, None]),
    },
    orders.items_count: {
        "2 x Rice, 3 x Tea": 2,
        "1 X Rice": 0,
        "1 x Box 6 x 6": 2,
        "1 x x B": 1,
        None: 0,
    },
    orders.item_lines: {
        "2 x Box 4 x 4, 1 x Salt, Pie": ["2 x Box 4 x 4", "1 x Salt, Pie"]
    },
    orders.line_dish: {
        "2 x Box 4 x 4 ": "Box 4 x 4",
        "2 x  ": None,
        "1234567 x Bun": None,
    },
    orders.has_failed: {" Timed OUT": True, "Delivered": False, None: False},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_scalar_function_returns_expected_values(spark, configure, rule, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    # Repartition to stop the optimizer from folding the local relation, so codegen is exercised.
    input_df = create_local_df(
        spark, [[value] for value in CASES[rule]], "text string"
    ).repartition(1)
    assert dict(input_df.select("text", rule(col("text"))).collect()) == CASES[rule]


def test_percentages_round_half_up_exactly(spark):
    pairs = [(201, 20000), (1, 3), (2, 3), (0, 7), (2**61, 2**61)]
    counts_df = create_local_df(spark, pairs, "part long, whole long")
    percents = counts_df.select(
        measures.rounded_percent(col("part"), col("whole"))
    ).collect()
    assert [str(row[0]) for row in percents] == [
        "1.01",
        "33.33",
        "66.67",
        "0.00",
        "100.00",
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    dst_gap_ts = times.to_order_time(lit("02:40 AM, March 10 2024"))
    result_df = spark.range(1).select(
        times.time_of_day(dst_gap_ts),
        times.weekday_name(dst_gap_ts),
        times.hour_start(dst_gap_ts),
        times.micros_between(
            dst_gap_ts - timedelta(hours=2), dst_gap_ts + timedelta(hours=2)
        ),
    )
    assert tuple(result_df.first()) == (
        "02:40:00",
        "Sunday",
        datetime(2024, 3, 10, 2),
        14_400_000_000,
    )
