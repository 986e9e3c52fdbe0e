from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

import pytest

from sheetlake.operators import rows as R
from sheetlake.operators.schema import rename_frame_columns
from sheetlake.sources.csv_files import csv_to_parquet
from tests.sheets import frame, golden_rows


def test_rename_is_simultaneous(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Portfolio int, Portfolio_from_file int, Other int")
    assert rename_frame_columns(df).columns == ["Portfolio_weight", "Portfolio", "Other"]


@pytest.mark.parametrize(
    "address, want",
    [("A1:Q258", (1, 1, 17, 258)), ("b2:d4", (2, 2, 4, 4)), ("AA1:AB3", (27, 1, 28, 3))],
)
def test_parse_address(address, want):
    assert R.parse_address(address) == want


def test_bad_address_is_refused():
    with pytest.raises(ValueError):
        R.parse_address("Q1:A3")
    with pytest.raises(ValueError):
        R.parse_address("A1")


def test_select_range_slices_and_pads(spark):
    out = {r.row_num: r.cells for r in R.select_range(frame(spark, golden_rows()), "B3:C9").collect()}
    assert out == {3: ["Layout", "Portfolio Full Name"], 4: ["Sample layout", "Sample Fund"],
                   7: ["Filter Level 1", "Filter Level 2"], 9: ["Carbon", None]}


def test_select_sheets_trims_names(spark):
    df = frame(spark, golden_rows(), sheet_name="  ESG Active-CO2 Emissions(1) \t")
    assert R.select_sheets(df).count() == len(golden_rows())
    assert R.select_sheets(frame(spark, golden_rows(), sheet_name="esg active-co2 emissions ")).count() == 0


def test_csv_files_land_as_parquet(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    # Invented trip lines; the third is malformed.
    (src / "trips_2021-01-01.csv").write_text(
        "vendor_id,pickup_at,fare_amount\n"
        "1,2021-01-01 10:00:00,9.5\n"
        "2,2021-01-01 11:00:00,7\n"
        "x,not a time,oops\n"
    )
    schema = StructType([
        StructField("vendor_id", IntegerType()),
        StructField("pickup_at", TimestampType()),
        StructField("fare_amount", DoubleType()),
    ])
    dest, rejects = str(tmp_path / "out"), str(tmp_path / "rejects")
    csv_to_parquet(spark, str(src), dest, schema, rejects)
    good = spark.read.parquet(dest).orderBy("vendor_id").collect()
    assert [(r.vendor_id, r.fare_amount) for r in good] == [(1, 9.5), (2, 7.0)]
    assert spark.read.parquet(rejects).count() == 1
