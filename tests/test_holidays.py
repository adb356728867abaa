import datetime as dt

from farelake.operators.holidays import enrich_holidays, holiday_calendar
from farelake.operators.star import dim_date

D = dt.date


def airports(spark):
    return spark.createDataFrame([("LHR", "London Heathrow ", "London", "GB", "Europe/London"),
                                  ("CDG", "Paris Charles de Gaulle", "Paris", "FR", "Europe/Paris"),
                                  ("AMS", "Amsterdam Schiphol", "Amsterdam", "NL", "Europe/Amsterdam"),
                                  ("ZZZ", "No Country Field", None, None, None)],
                                 "iata_code string, airport_name string, city string, country_code string, time_zone string")


def calendar(spark):
    return spark.createDataFrame([("GB", D(2023, 12, 25), "Christmas Day"), ("FR", D(2023, 12, 25), "Noel"),
                                  ("FR", D(2023, 7, 14), "National Day")],
                                 "country_code string, holiday_date date, holiday_name string")


def test_enrichment_golden_cases(spark):
    fares = spark.createDataFrame([
        ("LHR-CDG", "LHR", "CDG", D(2023, 12, 25)), ("LHR-CDG", "LHR", "CDG", D(2023, 7, 14)),
        ("CDG-AMS", "CDG", "AMS", D(2023, 7, 14)), ("LHR-CDG", "LHR", "CDG", D(2024, 1, 7)),
        ("XXX-CDG", "XXX", "CDG", D(2023, 12, 25)), ("ZZZ-LHR", "ZZZ", "LHR", D(2023, 12, 25)),
        ("LHR-CDG", "LHR", "CDG", None)], "route string, origin string, destination string, departure_date date")
    out = enrich_holidays(fares, airports(spark), calendar(spark))
    got = sorted((tuple(r) for r in out.select("route", "departure_date", "is_origin_holiday", "is_destination_holiday",
                                                "is_holiday_route", "holiday_name").collect()),
                 key=lambda r: (r[0], str(r[1])))
    assert got == sorted([
        ("LHR-CDG", D(2023, 12, 25), True, True, 1, "Christmas Day"),
        ("LHR-CDG", D(2023, 7, 14), False, True, 1, "National Day"),
        ("CDG-AMS", D(2023, 7, 14), True, False, 1, "National Day"),
        ("LHR-CDG", D(2024, 1, 7), False, False, 0, None),
        ("XXX-CDG", D(2023, 12, 25), False, True, 1, "Noel"),
        ("ZZZ-LHR", D(2023, 12, 25), False, True, 1, "Christmas Day"),
        ("LHR-CDG", None, False, False, 0, None)], key=lambda r: (r[0], str(r[1])))
    weekdays = {r.date: r.day_of_week for r in dim_date(fares).collect()}
    assert weekdays[D(2023, 12, 25)] == 2 and weekdays[D(2023, 7, 14)] == 6 and weekdays[D(2024, 1, 7)] == 1


def test_calendar_rules(spark):
    rules = spark.createDataFrame([
        (1, "gb", "New Year ", "fixed", 1, 1, None, None, None, None, None, None, None),
        (2, "GB", "New Year", "fixed", 1, 1, None, None, None, None, None, None, None),
        (3, "GB", "Bank Day", "fixed", 1, 1, None, None, None, 2024, None, None, None),
        (4, "GB", "Leap Day", "fixed", 2, 29, None, None, None, None, None, None, None),
        (5, "GB", "Easter Monday", "easter", None, None, None, None, 1, None, None, None, None),
        (6, "GB", "Late May", "nth_weekday", 5, None, 1, -1, None, None, None, None, None),
        (7, "GB", "One Off", "dated", None, None, None, None, None, None, None, D(2023, 6, 5), None),
        (8, "GB", "Regional", "fixed", 3, 17, None, None, None, None, None, None, "GB-NIR"),
        (9, "GB", "Old Day", "fixed", 8, 1, None, None, None, None, 2022, None, None),
    ], "rule_id long, country_code string, holiday_name string, kind string, month int, day int, weekday int, nth int, "
       "easter_offset int, first_year int, last_year int, holiday_date date, region string")
    cal = {(r.country_code, r.holiday_date): r.holiday_name for r in holiday_calendar(rules, 2023, 2024).collect()}
    assert cal == {
        ("GB", D(2023, 1, 1)): "New Year", ("GB", D(2024, 1, 1)): "Bank Day; New Year",
        ("GB", D(2024, 2, 29)): "Leap Day",
        ("GB", D(2023, 4, 10)): "Easter Monday", ("GB", D(2024, 4, 1)): "Easter Monday",
        ("GB", D(2023, 5, 29)): "Late May", ("GB", D(2024, 5, 27)): "Late May",
        ("GB", D(2023, 6, 5)): "One Off"}


def test_enrichment_keeps_row_count(spark, data_dir):
    from farelake.plans import common, holidays
    root = f"{data_dir}/odd"
    verified = common.verified(spark, root)
    assert holidays.enriched(spark, root).count() == verified.count()
