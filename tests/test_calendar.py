"""The calendar dimension: size, keys and the spellings of its names."""

from datetime import date

from chanlake.operators.marts import dim_dates


def test_default_calendar(spark):
    cal = {r.date_pk: r for r in dim_dates(spark).collect()}
    assert len(cal) == 1553
    assert min(cal) == date(2021, 10, 1) and max(cal) == date(2025, 12, 31)
    spots = {
        date(2022, 1, 1): (2022, 52, 6, "Saturday ", "January  ", True, "Sat", "Jan"),
        date(2023, 1, 1): (2023, 52, 0, "Sunday   ", "January  ", True, "Sun", "Jan"),
        date(2024, 12, 30): (2024, 1, 1, "Monday   ", "December ", False, "Mon", "Dec"),
    }
    for d, (year, week, dow, day_full, month_full, weekend, day_short, month_short) in spots.items():
        r = cal[d]
        assert (r.year, r.week_of_year, r.day_of_week, r.day_name_full, r.month_name_full, r.is_weekend,
                r.day_name_short, r.month_name_short) == (year, week, dow, day_full, month_full, weekend,
                                                          day_short, month_short)
    r = cal[date(2024, 3, 5)]
    assert (r.date_id, r.quarter, r.quarter_name, r.year_month, r.day_of_month, r.month) == \
        (20240305, 1, "2024-Q1", "2024-03", 5, 3)


def test_calendar_bounds_are_parameters(spark):
    assert dim_dates(spark, date(2026, 1, 1), date(2026, 1, 31)).count() == 31
