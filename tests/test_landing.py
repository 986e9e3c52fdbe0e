import datetime as dt

from sheetlake.layout import LANDED_FILES_SCHEMA, LEDGER_SCHEMA, PERIOD_REQUESTS_SCHEMA, TRIP_CSV_LINES_SCHEMA
from sheetlake.operators import landing as L
from sheetlake.operators import trips as T

T0 = dt.datetime(2021, 1, 1)


def test_delivery_names(spark):
    req = spark.createDataFrame(
        [(1, "c", 2020, 9, T0), (2, "c", 2021, 2, T0), (3, "c", 2021, 13, T0), (4, "c", None, None, dt.datetime(2022, 3, 5))],
        PERIOD_REQUESTS_SCHEMA,
    )
    got = {r.request_id: r.name for r in L.delivery_name(req).collect()}
    assert got == {1: "30_09_2020.zip", 2: "28_02_2021.zip", 3: None, 4: "30_03_2022.zip"}


def _listing(spark, rows):
    return spark.createDataFrame(
        [(p, z, n, 1, m, m) for p, z, n, m in rows], LANDED_FILES_SCHEMA
    )


def test_period_lookup_prefers_latest_landing(spark):
    landed = _listing(spark, [
        ("landing/ch1/b01/Input/30_03_2021.zip", "Input", "30_03_2021.zip", dt.datetime(2021, 4, 1)),
        ("landing/ch1/b01/Input/30_03_2021.zip", "Input", "30_03_2021.zip", dt.datetime(2021, 4, 9)),
        ("landing/ch1/b02/Input/30_03_2021.zip", "Input", "30_03_2021.zip", dt.datetime(2021, 5, 1)),
    ])
    req = spark.createDataFrame([(1, "landing/ch1/b01", 2021, 3, T0), (2, "landing/ch1/b01", 2021, 7, T0)], PERIOD_REQUESTS_SCHEMA)
    got = {r.request_id: (r.path, r.found) for r in L.delivery_period_lookup(req, landed).collect()}
    assert got == {1: ("landing/ch1/b01/Input/30_03_2021.zip", True), 2: (None, False)}


def test_pending_backfill(spark):
    landed = _listing(spark, [
        ("landing/ch1/b01/Input/30_09_2020.zip", "Input", "30_09_2020.zip", T0),
        ("landing/ch1/b01/Input/30_06_2021.zip", "Input", "30_06_2021.zip", T0),
        ("landing/ch1/b01/Input/30_08_2020.zip", "Input", "30_08_2020.zip", T0),
        ("landing/ch1/b01/Input/notes.txt", "Input", "notes.txt", T0),
        ("landing/ch1/b01/Input/30_07_2020.ZIP", "Input", "30_07_2020.ZIP", T0),
        ("landing/ch1/b01/Archive/output/30_08_2020.zip", "Archive/output", "30_08_2020.zip", T0),
        ("landing/ch1/b02/Archive/output/30_06_2021.zip", "Archive/output", "30_06_2021.zip", T0),
    ])
    got = {(r.channel, r.name) for r in L.pending_backfill(landed, "30_09_2020.zip").collect()}
    assert got == {("landing/ch1/b01", "30_06_2021.zip")}


def test_lateness_and_duplicates(spark):
    landed = _listing(spark, [
        ("landing/ch1/b01/Input/30_01_2021.zip", "Input", "30_01_2021.zip", dt.datetime(2021, 2, 20, 5)),
        ("landing/ch1/b01/Input/corrections/30_01_2021.zip", "Input/corrections", "30_01_2021.zip", dt.datetime(2021, 3, 1)),
        ("landing/ch1/b01/Input/corrections/30_01_2021.zip", "Input/corrections", "30_01_2021.zip", dt.datetime(2021, 3, 1)),
        ("landing/ch1/b01/Input/9_2021.zip", "Input", "9_2021.zip", dt.datetime(2021, 3, 1)),
    ])
    late = L.delivery_lateness(landed).collect()
    assert [(r.year, r.month, r.days_late, r.late, r.landings) for r in late] == [(2021, 1, 20, True, 2)]
    dup = L.duplicate_landings(landed).collect()
    assert [(r.copies, r.winner_path) for r in dup] == [(2, "landing/ch1/b01/Input/corrections/30_01_2021.zip")]


def test_ledger_and_unprocessed(spark):
    ledger = spark.createDataFrame([
        ("a.zip", "x/Input/a.zip", 2, dt.datetime(2021, 1, 2)),
        ("a.zip", "x/Input/a.zip", 1, dt.datetime(2021, 1, 3)),
        ("wrong.zip", "x/Input/b.zip", 4, dt.datetime(2021, 1, 1)),
        ("b.zip", "x/Input/b.zip", 4, dt.datetime(2021, 1, 1)),
    ], LEDGER_SCHEMA)
    got = {r.path: (r.name, r.first_batch, r.entries) for r in L.ledger_compaction(ledger).collect()}
    assert got == {"x/Input/a.zip": ("a.zip", 1, 2), "x/Input/b.zip": ("b.zip", 4, 2)}
    landed = _listing(spark, [
        ("x/Input/a.zip", "Input", "a.zip", dt.datetime(2021, 1, 1)),
        ("x/Input/c.zip", "Input", "c.zip", dt.datetime(2021, 1, 1)),
        ("x/Output/d.zip", "Output", "d.zip", dt.datetime(2021, 1, 1)),
    ])
    un = L.unprocessed_landings(landed, ledger, dt.datetime(2021, 1, 11)).collect()
    assert [(r.path, r.age_days) for r in un] == [("x/Input/c.zip", 10)]


def test_path_parts(spark):
    df = spark.createDataFrame([(p,) for p in ["a/b/30_09_2021.zip.part", "pizza.zip", "d/.hidden", "d/noext", "d/x.TXT"]], "path string")
    got = {r.path: (r.folder, r.base, r.stem, r.extension) for r in L.path_parts(df).collect()}
    assert got == {
        "a/b/30_09_2021.zip.part": ("a/b", "30_09_2021.zip.part", "30_09_2021.zip", "part"),
        "pizza.zip": ("", "pizza.zip", "pizza", "zip"),
        "d/.hidden": ("d", ".hidden", ".hidden", ""),
        "d/noext": ("d", "noext", "noext", ""),
        "d/x.TXT": ("d", "x.TXT", "x", "txt"),
    }


def test_trip_lines(spark, tmp_path):
    header = "vendor_id,pickup_at,dropoff_at,passenger_count,trip_distance,pu_zone,do_zone,payment_type,fare_amount,tip_amount,total_amount"
    lines = [
        ("f.csv", 1, header),
        ("f.csv", 2, "1,2021-01-01 10:00:00,2021-01-01 10:10:00,,1.5,3,4,1,9.5,1,10.5"),
        ("f.csv", 3, "1;2021-01-01 10:00:00;2021-01-01 10:10:00;1;1.5;3;4;1;9.5;1;10.5"),
        ("f.csv", 4, "1,2021-01-01 10:00:00,2021-01-01 10:10:00,1,1.5,3"),
        ("f.csv", 5, "1,2021-01-01 10:00:00,2021-01-01 10:10:00,1,1.5,3,4,1,9.5,1,10.5,extra"),
        ("f.csv", 6, "x,2021-01-01 10:00:00,2021-01-01 10:10:00,1,1.5,3,4,1,9.5,1,10.5"),
    ]
    parsed = T.parse_trip_lines(spark.createDataFrame(lines, TRIP_CSV_LINES_SCHEMA))
    good = T.good_trips(parsed).collect()
    assert [(r.line_no, r.passenger_count, r.total_amount) for r in good] == [(2, None, 10.5)]
    assert sorted(r.line_no for r in T.rejected_trips(parsed).collect()) == [3, 4, 5, 6]
    T.write_trips(parsed, str(tmp_path))
    written = T.read_trips(spark, str(tmp_path))
    assert sorted(T.good_trips(written).collect()) == sorted(good)
    assert sorted(T.rejected_trips(written).collect()) == sorted(T.rejected_trips(parsed).collect())
