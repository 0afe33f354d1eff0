"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from boardwatch.functions import arithmetic, cells, names, times
from tests.support import at, create_df


def evaluate_cases(spark, schema, column_fn, cases):
    """Map each input case (a value or a tuple of column values) to its ``column_fn`` result."""
    df = create_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    results = df.select(column_fn(*map(F.col, df.columns))).toArrow().column(0)
    return dict(zip(cases, results.to_pylist()))


def check(spark, schema, column_fn, expected):
    assert evaluate_cases(spark, schema, column_fn, list(expected)) == expected


PLAYER_CELLS = {
    "Player Note Ann Lee Bos - PG,SG 7:30 pm": ("Ann Lee", "Bos - PG,SG"),
    "No new player Notes Bo De Vries NY - C": ("Bo De Vries", "NY - C"),
    "Player Note Zoë Ré Mél - C": ("Zoë Ré", "Mél - C"),
    "Old Note New Note Cy Roy Den - SF": ("Cy Roy", "Den - SF"),
    "Note Ann Lee": ("Note Ann Lee", None),
    "Ann Lee Boston - C": ("Ann Lee Boston - C", "ton - C"),
    "Ann Lee Bos -x": ("Ann Lee", None),
    None: (None, None),
}


def test_extracts_name_and_team_from_player_cells(spark):
    for index, column_fn in enumerate(
        [names.clean_player_name, names.extract_team_position]
    ):
        check(
            spark,
            "c string",
            column_fn,
            {cell: v[index] for cell, v in PLAYER_CELLS.items()},
        )


def test_clean_player_name_does_not_truncate_long_cells(spark):
    name = "word " * 100_000 + "end"
    check(spark, "c string", names.clean_player_name, {f"{name} Bos - C": name})


def test_abbreviate_name_uses_initial_of_second_word(spark):
    expected = {
        "Ann Lee": "Ann L.",
        "Ann Long": "Ann L.",
        "Bo van Vries": "Bo v.",
        "Gus 😀mile": "Gus 😀.",
        " Ann Lee": " A.",
        "Ann  Lee": None,
        "Ann ": None,
        "Solo": None,
        "": None,
        None: None,
    }
    check(spark, "player string", names.abbreviate_name, expected)


def test_fold_spelling_normalizes_case_and_accents_but_preserves_spaces(spark):
    expected = {
        "José": "jose",
        "José": "jose",
        "JOSE ": "jose ",
        "Йо": "ио",
        None: None,
    }
    check(spark, "player string", names.fold_spelling, expected)


def test_count_and_share_parsing_requires_full_match(spark):
    counts = {
        "1,234": 1234,
        "-7": -7,
        "9" * 15: 10**15 - 1,
        "9" * 16: None,
        "1.0": None,
        "٣": None,
    }
    check(
        spark,
        "c string",
        cells.parse_count,
        {**counts, "--": None, "5\n": None, None: None},
    )
    shares = {
        "30": 30.0,
        "41.5": 41.5,
        "41.": None,
        "+4": None,
        "1e2": None,
        "NaN": None,
    }
    check(spark, "c string", cells.parse_share, shares)


def test_pct_change_rounds_exact_quotient_half_away_from_zero(spark):
    def compute_exact_pct(delta, current):
        hundredths = int(abs(Fraction(delta * 10_000, current)) + Fraction(1, 2))
        return Decimal(hundredths if delta * current >= 0 else -hundredths) / 100

    divisors = (-160, 3, 160, 800, 20_000, 10**15 - 1)
    deltas = (*range(-99, 100), 10**14, -(10**15) - 1)
    cases = [(delta, current) for delta in deltas for current in divisors]
    expected = {case: compute_exact_pct(*case) for case in cases}
    assert expected[23, 160] == Decimal("14.38")
    null_cases = {(5, 0): None, (None, 5): None, (2**63 - 1, 1): None}
    check(
        spark, "a bigint, b bigint", arithmetic.pct_change, {**expected, **null_cases}
    )


def test_pct_share_rounds_half_to_even(spark):
    expected = {(part, 2000): round(part / 2000 * 1000) / 10 for part in range(2001)}
    assert expected[25, 2000] == 1.2
    check(spark, "a bigint, b bigint", arithmetic.pct_share, {**expected, (1, 0): None})


def test_nearest_second_rounds_half_up(spark):
    expected = {
        at("01-01 10:00:00.499999"): at("01-01 10:00:00"),
        at("01-01 10:00:00.500000"): at("01-01 10:00:01"),
        at("01-01 23:59:59.500000"): at("01-02 00:00:00"),
        datetime(1969, 12, 31, 23, 59, 58, 600_000): datetime(1969, 12, 31, 23, 59, 59),
    }
    check(spark, "t timestamp_ntz", times.nearest_second, expected)


@pytest.mark.parametrize("day", ["03-10", "11-03"])
def test_time_functions_ignore_dst_in_session_time_zone(spark, day):
    start = at(f"{day} 00:30:00")
    end = at(f"{day} 02:30:00.750000")
    check(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        times.whole_seconds,
        {(start, end): 7200},
    )
    check(spark, "t timestamp_ntz", times.hour_start, {end: at(f"{day} 02:00:00")})
    expected_micros = (end - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    check(spark, "t timestamp_ntz", times.epoch_micros, {end: expected_micros})


def test_weeks_start_on_monday(spark):
    expected = {
        at("01-07 23:59:59"): date(2024, 1, 1),
        at("01-08 00:00:00"): date(2024, 1, 8),
    }
    check(spark, "t timestamp_ntz", times.week_start, expected)
