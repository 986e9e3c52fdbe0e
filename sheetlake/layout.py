"""Fixed description of the monthly attribution report.

A report workbook has 27 sheets: nine breakdowns ("dimensions"), each for
month-, quarter- and year-to-date. Every sheet has the same 17-column table
(A-Q). The values below are what the report producer writes; the operators
take them as defaults so the same code can serve other spreadsheet reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine report dimensions, as the producer spells them in sheet names.
DIMENSIONS = (
    "Classical GICS",
    "Total Exposure",
    "ESG Risk Score",
    "Controversy Sco",
    "CO2 Emissions",
    "Waste Intensity",
    "ESG Risk Moment",
    "NNIP Risk Indic",
    "Water Intensity",
)

SHEET_PREFIX = "ESG Active-"

# Dimensions whose quarter/year sheets put a space before the "(1)"/"(2)" suffix.
SPACED_SUFFIX_DIMENSIONS = ("Classical GICS", "Total Exposure")

# Sheet-name suffix -> time lens. No suffix means month-to-date.
LENS_BY_SUFFIX = {"1": "QTD", "2": "YTD"}


def report_sheet_names() -> tuple[str, ...]:
    """The 27 expected sheet names, with the producer's trailing space."""
    names = []
    for suffix in ("", "(1)", "(2)"):
        for dim in DIMENSIONS:
            if not suffix:
                names.append(f"{SHEET_PREFIX}{dim} ")
            elif dim in SPACED_SUFFIX_DIMENSIONS:
                names.append(f"{SHEET_PREFIX}{dim} {suffix} ")
            else:
                names.append(f"{SHEET_PREFIX}{dim}{suffix} ")
    return tuple(names)


REPORT_SHEETS = report_sheet_names()

# Curated names of the 17 table columns A-Q, by position.
CELL_COLUMNS = (
    "Description",
    "Filter_Level_1",
    "Filter_Level_2",
    "Filter_Level_3",
    "Level",
    "CUSIP",
    "Portfolio_weight",
    "Benchmark_weight",
    "Active_weight",
    "Portfolio_return",
    "Benchmark_return",
    "Active_return",
    "Portfolio_returncontribution",
    "Benchmark_returncontribution",
    "Active_returncontribution",
    "Sector_Allocation",
    "Security_Selection",
)
TEXT_COLUMNS = CELL_COLUMNS[:4] + (CELL_COLUMNS[5],)
MEASURES = CELL_COLUMNS[6:]  # G-Q
BP_MEASURES = CELL_COLUMNS[9:]  # J-Q, in basis points
WEIGHT_MEASURES = CELL_COLUMNS[6:9]  # G-I, in percent

# Report header text -> curated column name, in the order the report's
# specification lists them. ".1" marks the second occurrence of a header.
COLUMN_MAP = (
    ("Filter Level 1", "Filter_Level_1"),
    ("Filter Level 2", "Filter_Level_2"),
    ("Filter Level 3", "Filter_Level_3"),
    ("Portfolio", "Portfolio_weight"),
    ("Benchmark", "Benchmark_weight"),
    ("Active", "Active_weight"),
    ("Portfolio (bp)", "Portfolio_return"),
    ("Benchmark (bp)", "Benchmark_return"),
    ("Active (bp)", "Active_return"),
    ("Portfolio (bp).1", "Portfolio_returncontribution"),
    ("Benchmark (bp).1", "Benchmark_returncontribution"),
    ("Active (bp).1", "Active_returncontribution"),
    ("Sector Allocation (bp)", "Sector_Allocation"),
    ("Security Selection (bp)", "Security_Selection"),
    ("Portfolio_from_file", "Portfolio"),
)

# Report labels in columns B/C that never start a record key.
EXCLUDED_KEY_LABELS = (
    "Layout",
    "ESG Active Attributions MTD",
    "Filter Level 1",
    "Filter Level 2",
    "Portfolio Full Name",
)

# Folders of a delivery that hold the attribution workbooks.
ATTRIBUTION_FOLDERS = ("Active Attribution", "Active_Attribution")

HEADER_MARKER = "Filter Level 3"
UMBRELLA_CODE = "UQ7001"

MEASURE_TYPE = "decimal(28,10)"
SUM_TYPE = "decimal(38,10)"

SHEET_ROWS_SCHEMA = StructType(
    [
        StructField("source_path", StringType()),
        StructField("sheet_index", IntegerType()),
        StructField("sheet_name", StringType()),
        StructField("row_num", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

DELIVERIES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

LANDED_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("zone", StringType()),
        StructField("name", StringType()),
        StructField("size", LongType()),
        StructField("modified", TimestampType()),
        StructField("listed_at", TimestampType()),
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("path", StringType()),
        StructField("batch_id", LongType()),
        StructField("recorded_at", TimestampType()),
    ]
)

PERIOD_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("channel", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("as_of", TimestampType()),
    ]
)

TRIP_CSV_LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


@dataclass(frozen=True)
class ReportLayout:
    """Positions, bounds and labels of one spreadsheet report layout."""

    leading_rows: int = 6
    trailing_rows: int = 4
    metadata_row: int = 4
    code_cell: int = 3  # column D
    date_cell: int = 4  # column E
    level_cell: int = 4  # column E
    excluded_levels: tuple[int, ...] = (1, 2)
    low: float | None = -1.0
    high: float | None = 1_000_000.0
    dimensions: tuple[str, ...] = DIMENSIONS
    sheet_prefix: str = SHEET_PREFIX
    excluded_key_labels: tuple[str, ...] = EXCLUDED_KEY_LABELS
    columns: tuple[str, ...] = CELL_COLUMNS
    measures: tuple[str, ...] = field(default=MEASURES)


DEFAULT_LAYOUT = ReportLayout()
