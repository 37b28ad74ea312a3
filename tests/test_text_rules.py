"""Edge cases of dates, times, names and sites, worked by hand."""

from pyspark.sql import functions as F

from wardcast.functions.temporal import parse_visit_date, repair_time
from wardcast.functions.text import parse_decimal, trim_edges
from wardcast.operators.summaries import select_series
from wardcast.operators.weather import nearest_station


def test_a_final_line_break_makes_dates_and_times_malformed(spark):
    rows = [("2022-01-02", "08:30"), ("2022-01-02\n", "08:30\n"), ("02/01/2022\n", "8:30")]
    got = spark.createDataFrame(rows, "d string, t string").select(parse_visit_date(F.col("d")).cast("string"), repair_time(F.col("t")))
    assert [tuple(r) for r in got.collect()] == [("2022-01-02", "08:30"), (None, "00:00"), (None, "00:00")]


def test_accented_letters_match_in_either_case(spark):
    names = spark.createDataFrame([("HOSPITAL DEL RÍO",), ("Hospital Sur",)], "hospital string")
    assert [r.hospital for r in select_series(names, pattern="río").collect()] == ["HOSPITAL DEL RÍO"]


def test_all_white_space_is_trimmed(spark):
    got = spark.createDataFrame([("   a b\x0b　",)], "c string").select(trim_edges(F.col("c")))
    assert got.first()[0] == "a b"


def test_no_sites_give_no_stations(spark):
    sites = spark.createDataFrame([], "lat double, lon double")
    stations = spark.createDataFrame([(1, 40.0, -3.0, True)], "station_id long, lat double, lon double, has_hourly boolean")
    assert nearest_station(sites, stations).count() == 0


def test_numbers_of_digits_alone_and_others_are_read_alike(spark):
    texts = {"42": 42.0, "007": 7.0, " 42\t": 42.0, "+4.5": 4.5, ".5": 0.5, "42\n": 42.0, "4d": None, "1e3": None, "NaN": None, "": None, "٤٢": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal(F.col("t")).alias("x")).collect()
    assert {r.t: r.x for r in rows} == texts
