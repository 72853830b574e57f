"""Edge case tests for checks, monitors and profiles. All rows, including the malformed ones, are synthetic."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gatewright.checks import jobs as checks
from gatewright.checks.periods import with_effective_period
from gatewright.checks.reconcile import compare_checksums
from gatewright.monitors import jobs as monitors
from gatewright.operators.frames import create_local_dataframe
from gatewright.profiling.exact import column_profiles, find_functional_dependencies
from tests.support import (
    at,
    write_data_folder,
    collect_rows,
    settings,
    make_staging_table,
    table,
)

NOON = at("2024-02-01 12:00")
PERIOD_SCHEMA = "id INT, owner INT, valid_from DATE, valid_to DATE"


def write_payments_folder(spark, tmp_path, rows, **defaults):
    return write_data_folder(
        tmp_path,
        staging_payments=make_staging_table(
            spark, "staging_payments", rows, **defaults
        ),
    )


def write_people_folder(spark, tmp_path, rows):
    return write_data_folder(
        tmp_path, staging_people=make_staging_table(spark, "staging_people", rows)
    )


def test_range_bounds_are_inclusive_and_nan_is_reported_separately(spark, tmp_path):
    rows = [
        {"amount": Decimal("0.01"), "fee": Decimal(1000), "fx_rate": 0.001},
        {"amount": Decimal("0.00"), "fee": Decimal("1000.01"), "fx_rate": math.nan},
        {"fx_rate": -math.inf},
        {"fx_rate": -math.inf, "ingest_id": 3},
    ]
    violations_df = checks.check_range(
        spark, write_payments_folder(spark, tmp_path, rows)
    )
    assert collect_rows(violations_df, "ingest_id", "column_name", "reason") == [
        (2, "amount", "below"),
        (2, "fee", "above"),
        (2, "fx_rate", "nan"),
        (3, "fx_rate", "below"),
    ]


def test_date_check_requires_strict_format_and_valid_calendar_date(spark, tmp_path):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10", None]
    reasons = dict.fromkeys(
        ["1900-02-29", "0000-01-01", "2024-13-01", "2024-04-31"], "no_such_day"
    )
    malformed = [
        "",
        "2024-1-05",
        "2024-01-05\n",
        " 2024-01-05",
        "2024-01-0\N{THAI DIGIT FIVE}",
    ]
    reasons |= dict.fromkeys(malformed, "bad_format")
    data_dir = write_payments_folder(
        spark, tmp_path, [{"value_date": text} for text in [*valid, *reasons]]
    )
    assert (
        dict(
            collect_rows(
                checks.check_date_text(spark, data_dir), "value_date", "reason"
            )
        )
        == reasons
    )


def test_pattern_check_requires_full_match_and_handles_long_values(spark, tmp_path):
    emails = [
        "a@b.c",
        "a@b.c\n",
        "",
        None,
        "a@b" + ".c" * 20_000,
        "a@b" + ".c" * 20_000 + ".",
    ]
    violations_df = checks.check_pattern(
        spark,
        write_people_folder(spark, tmp_path, [{"email": email} for email in emails]),
    )
    assert collect_rows(violations_df, "ingest_id") == [(2,), (3,), (6,)]


def test_allowed_value_suggestions_normalize_only_spaces_and_ascii_case(
    spark, tmp_path
):
    suggestions = {
        " usd ": "USD",
        "\tUSD": None,
        "U\N{LATIN SMALL LETTER LONG S}D": None,
        "": None,
        "Settled": None,
    }
    data_dir = write_payments_folder(
        spark, tmp_path, [{"currency": code} for code in [*suggestions, "EUR", None]]
    )
    assert (
        dict(
            collect_rows(
                checks.check_allowed_values(spark, data_dir), "bad_value", "suggestion"
            )
        )
        == suggestions
    )


def test_text_hygiene_uses_byte_length_and_detects_trailing_invisible_characters(
    spark, tmp_path
):
    write_people_folder(
        spark, tmp_path, [{"name": name} for name in ["é" * 128, "é" * 129, ""]]
    )
    data_dir = write_payments_folder(
        spark, tmp_path, [{"memo": "x" * 50_000 + "\N{ZERO WIDTH SPACE}"}]
    )
    violations_df = checks.check_text_hygiene(spark, data_dir)
    assert collect_rows(
        violations_df, "column_name", "ingest_id", "has_invisible", "too_long"
    ) == [
        ("memo", 1, True, True),
        ("name", 2, False, True),
    ]


def test_json_check_validates_field_types_using_last_duplicate_key(spark, tmp_path):
    problems = {
        '{"attempts": 123456789012345678901234567890, "channel": 1, "channel": "", "device": null}': None,
        '{"channel": "7", "attempts": 0, "device": {"os": 1, "os": "x"}}': None,
        '{"channel": "web", "attempts": 1} 1': "not_object",
        '{"channel": "web", "channel": null, "attempts": 1}': "bad_channel",
        '{"channel": "web", "attempts": -0}': "bad_attempts",
        '{"channel": "web", "attempts": 1e2}': "bad_attempts",
        '{"channel": "web", "attempts": 1, "device": {}}': "bad_device",
        '{"channel": "web", "attempts": 1, "device": [{"os": "x"}]}': "bad_device",
        r'{"channel": "web", "attempts": 1, "device": "{\"os\": \"x\"}"}': "bad_device",
    }
    violations_df = checks.check_json_payload(
        spark,
        write_payments_folder(spark, tmp_path, [{"attrs": text} for text in problems]),
    )
    assert collect_rows(violations_df, "ingest_id", "problem") == [
        pair for pair in enumerate(problems.values(), 1) if pair[1]
    ]


def test_interval_check_compares_against_all_earlier_periods(spark, tmp_path):
    periods = [(1, 20), (2, 3), (10, 11), (20, 21), (22, 22), (25, None), (30, 31)]
    terms = [
        {
            "term_id": term_id,
            "valid_from": date(2024, 1, start),
            "valid_to": end and date(2024, 1, end),
        }
        for term_id, (start, end) in enumerate(periods, 1)
    ]
    data_dir = write_data_folder(
        tmp_path, account_terms=table(spark, "account_terms", terms, account_id=1)
    )
    assert collect_rows(
        checks.check_interval_integrity(spark, data_dir),
        "term_id",
        "problem",
        "gap_days",
    ) == [
        (2, "overlap", None),
        (3, "overlap", None),
        (5, "empty", None),
        (6, "gap", 4),
        (7, "overlap", None),
    ]


@pytest.mark.parametrize(
    "offsets", [[], [7], range(64), [-700_000, *range(-5, 150), 2_000_000]]
)
def test_effective_period_matches_brute_force(spark, offsets):
    rng = random.Random(3)
    base_date = date(2024, 1, 1)
    periods = [(0, 1, None, None), (1, 2, date(1, 1, 1), date(2024, 2, 1))]
    for period_id in range(2, 80):
        start = base_date + timedelta(rng.randrange(-20, 140, 3))
        end = (
            start + timedelta(rng.choice([-1, 0, 1, 8, 9, 30, 64, 100]))
            if period_id % 20
            else None
        )
        periods.append((period_id, rng.choice([1, 1, 1, 2, None]), start, end))
    rows = [
        (owner, base_date + timedelta(offset))
        for owner in (1, 2, 3)
        for offset in offsets
    ]

    def find_effective_period_id(owner, day):
        candidates = [
            (start, period_id, end or date.max)
            for period_id, period_owner, start, end in periods
            if period_owner == owner and start
        ]
        return max(
            (period for period in candidates if period[0] <= day < period[2]),
            default=(None, None),
        )[1]

    input_df = create_local_dataframe(
        spark, [*rows, (None, base_date), (1, None)], "owner INT, day DATE"
    )
    result_df = with_effective_period(
        input_df,
        create_local_dataframe(spark, periods, PERIOD_SCHEMA),
        "id",
        "owner",
        "day",
        [],
    )
    expected = [
        (None, base_date, None),
        (1, None, None),
        *[(*row, find_effective_period_id(*row)) for row in rows],
    ]
    assert collect_rows(result_df) == expected


def test_effective_period_scales_with_skewed_join_key(spark):
    # Joining on owner alone would produce ten billion rows.
    days_df = spark.range(100_000).selectExpr(
        "int(id)", "1 AS owner", "date_from_unix_date(int(id)) AS day"
    )
    periods_df = days_df.selectExpr(
        "id", "owner", "day AS valid_from", "date(NULL) AS valid_to"
    )
    result_df = with_effective_period(
        days_df.drop("id"), periods_df, "id", "owner", "day", []
    )
    assert result_df.where("id = unix_date(day)").count() == 100_000


def test_rolling_window_excludes_start_and_includes_end(spark, tmp_path):
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    payments = [
        (NOON, 6),
        (NOON, 6),
        (NOON + day - microsecond, -1),
        (NOON + day, 11),
        (NOON + day + microsecond, 1),
    ]
    rows = [
        {"record_id": n, "event_time": time, "amount": Decimal(amount)}
        for n, (time, amount) in enumerate(payments)
    ]
    data_dir = write_payments_folder(
        spark, tmp_path, rows, account_id=1, currency="USD"
    )
    write_data_folder(
        tmp_path,
        accounts=table(
            spark, "accounts", [{"account_id": 1, "daily_limit": Decimal(10)}]
        ),
    )
    violations_df = checks.check_rolling_limit(spark, data_dir)
    assert collect_rows(violations_df, "record_id", "rolling_amount") == [
        (0, 12),
        (1, 12),
        (2, 11),
        (4, 11),
    ]


def test_double_posting_window_is_one_minute_regardless_of_session_time_zone(
    spark, tmp_path
):
    # Thirty seconds before Berlin's DST transition from 02:00 to 03:00.
    start = at("2024-03-31 01:59:30")
    offsets = [0, 0, 60, 120.000001, 179.9, 3660]
    rows = [
        {"record_id": n, "event_time": start + timedelta(seconds=s)}
        for n, s in enumerate(offsets)
    ]
    data_dir = write_payments_folder(
        spark, tmp_path, rows, account_id=1, currency="USD", amount=Decimal(5)
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert collect_rows(checks.check_double_posting(spark, data_dir)) == [
            (1, 1, 0, 0),
            (2, 1, 1, 60),
            (4, 1, 3, 59),
        ]


def test_checksums_ignore_row_order_and_detect_data_changes(spark):
    source = [
        ("reordered", 1, 2),
        ("reordered", 3, 4),
        ("moved", 1, None),
        *[("swapped", 1, 1)] * 2,
        ("lost", 1, 1),
    ]
    target = [
        ("reordered", 3, 4),
        ("reordered", 1, 2),
        ("moved", None, 1),
        *[("swapped", 2, 2)] * 2,
    ]
    dfs = [
        create_local_dataframe(spark, rows, "fault STRING, a INT, b INT")
        for rows in (source, target)
    ]
    assert collect_rows(compare_checksums(*dfs, {"fault": F.col("fault")})) == [
        ("lost", 1, 0, False),
        ("moved", 1, 1, False),
        ("reordered", 2, 2, True),
        ("swapped", 2, 2, False),
    ]


def test_feed_is_stale_or_late_only_above_threshold(spark, tmp_path):
    rows = [
        {"feed": "a", "loaded_at": NOON, "event_time": NOON - timedelta(hours=24)},
        {"feed": "a", "loaded_at": NOON - timedelta(seconds=1.9), "event_time": NOON},
        {
            "feed": "b",
            "loaded_at": NOON - timedelta(hours=48),
            "event_time": at("1970-01-01"),
        },
        {"feed": "c", "loaded_at": NOON - timedelta(hours=48, microseconds=1)},
    ]
    freshness_df = monitors.monitor_feed_freshness(
        spark, write_payments_folder(spark, tmp_path, rows)
    ).drop("last_loaded_at")
    assert collect_rows(freshness_df) == [
        ("a", False, 1, 0, 1),
        ("b", False, None, 1, 0),
        ("c", True, None, 0, 0),
    ]


def test_profiles_count_nans_and_signed_zeros_as_one_distinct_value_each(spark):
    values = [0.0, -0.0, math.nan, math.nan, math.inf, 3.0, None]
    profiles_df = column_profiles(
        create_local_dataframe(
            spark, [(value, None) for value in values], "rate DOUBLE, note STRING"
        )
    )
    note, rate = collect_rows(profiles_df)
    assert note == ("note", 7, 7, 0, None, None, None, None, None, None)
    assert rate[:7] == ("rate", 7, 1, 4, 0.0, 3.0, 1.0) and math.isclose(
        rate[7], math.sqrt(2)
    )


def test_functional_dependencies_include_column_pairs_never_both_non_null(spark):
    df = create_local_dataframe(spark, [(1, None), (None, "x")], "a INT, b STRING")
    assert collect_rows(find_functional_dependencies(df)) == [
        ("a", "b", 0, 0, 0, None),
        ("b", "a", 0, 0, 0, None),
    ]
