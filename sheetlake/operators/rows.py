"""Row-level operators on decoded sheet rows (``sheet_rows``).

Input rows carry ``source_path, sheet_index, sheet_name, row_num, cells``.
A sheet is identified by ``(source_path, sheet_index)``. Every operator here
is a projection, a filter, or an aggregation over the sheet key joined back;
none collects rows to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions.sheets import trimmed_name
from sheetlake.functions.values import level_value
from sheetlake.layout import BP_MEASURES, CELL_COLUMNS, COLUMN_MAP, REPORT_SHEETS

SHEET_KEY = ("source_path", "sheet_index")


def sheet_window() -> Window:
    """A window over one sheet."""
    return Window.partitionBy(*SHEET_KEY)


def cell(i: int, cells: str = "cells"):
    """The i-th (0-based) cell, NULL when the row is shorter."""
    return F.get(F.col(cells), i)


def drop_leading_rows(df: DataFrame, n: int = 6) -> DataFrame:
    """Remove each sheet's preamble: physical rows 1..n."""
    return df.filter(F.col("row_num") > n)


def with_last_row(df: DataFrame, name: str = "last_row") -> DataFrame:
    """Add the sheet's greatest physical row number to each row.

    The per-sheet maximum is an aggregation (copies collapse map-side) joined
    back on the sheet key, so a hot sheet key can be split by adaptive
    execution instead of landing in one window partition.
    """
    last = df.groupBy(*SHEET_KEY).agg(F.max("row_num").alias(name))
    return df.join(last, list(SHEET_KEY))


def drop_trailing_rows(df: DataFrame, n: int = 4) -> DataFrame:
    """Remove each sheet's footer: its last n physical rows, blank ones included.

    Blank rows are absent from ``sheet_rows`` but still counted, because the
    bound is taken on physical row numbers, not on the rows present.
    """
    return (
        with_last_row(df, "_last_row")
        .filter(F.col("row_num") <= F.col("_last_row") - n)
        .drop("_last_row")
    )


def select_sheets(df: DataFrame, names: tuple[str, ...] = REPORT_SHEETS) -> DataFrame:
    """Keep rows of the listed sheets; names compare after trimming, case-sensitive."""
    trimmed = sorted({n.strip() for n in names})
    return df.filter(trimmed_name("sheet_name").isin(*trimmed))


_ADDRESS = re.compile(r"^([A-Z]+)([0-9]+):([A-Z]+)([0-9]+)$")


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number: A=1, Q=17, AA=27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def parse_address(address: str) -> tuple[int, int, int, int]:
    """'A1:Q258' -> (first_col, first_row, last_col, last_row), all 1-based."""
    m = _ADDRESS.match(address.strip().upper())
    if not m:
        raise ValueError(f"not a cell range: {address!r}")
    c1, r1, c2, r2 = column_number(m[1]), int(m[2]), column_number(m[3]), int(m[4])
    if c1 > c2 or r1 > r2:
        raise ValueError(f"empty cell range: {address!r}")
    return c1, r1, c2, r2


def select_range(df: DataFrame, address: str = "A1:Q258") -> DataFrame:
    """Keep a rectangle of cells: rows within bounds, cells sliced and padded."""
    c1, r1, c2, r2 = parse_address(address)
    width = c2 - c1 + 1
    sliced = F.array(*[F.get(F.col("cells"), c1 - 1 + i) for i in range(width)])
    return (
        df.filter(F.col("row_num").between(r1, r2))
        .withColumn("cells", sliced)
        .filter(F.exists("cells", lambda x: x.isNotNull()))
    )


def filter_level_text(df: DataFrame, level_cell: int = 4) -> DataFrame:
    """The looser text test on column E: contains 'Level', or contains '3'
    and does not end in '0'. Untrimmed and case-sensitive; NULL drops."""
    e = cell(level_cell)
    keep = e.contains("Level") | (e.contains("3") & ~e.endswith("0"))
    return df.filter(F.coalesce(keep, F.lit(False)))


def exclude_levels(
    df: DataFrame, levels: tuple[int, ...] = (1, 2), level_cell: int = 4
) -> DataFrame:
    """Keep rows whose column E is an integral level not in ``levels``; adds Level."""
    lvl = level_value(cell(level_cell))
    return df.withColumn("Level", lvl).filter(
        F.col("Level").isNotNull() & ~F.col("Level").isin(*levels)
    )


def map_cells(df: DataFrame, rewrites: dict[int, object]) -> DataFrame:
    """Replace some cells of ``cells`` by expressions of the old cell.

    The array keeps its length; positions beyond its end stay absent, so a
    rewrite never pads a short row.
    """
    def rewrite(x, i):
        out = x
        for pos, fn in rewrites.items():
            out = F.when(i == pos, fn(x)).otherwise(out)
        return out

    return df.withColumn("cells", F.transform("cells", rewrite))


def zero_negatives(df: DataFrame) -> DataFrame:
    """In the eight bp measures (J-Q) text starting with '-' becomes '0.00'."""
    bp_positions = [CELL_COLUMNS.index(c) for c in BP_MEASURES]
    return map_cells(
        df,
        {
            p: (lambda x: F.when(x.startswith("-"), F.lit("0.00")).otherwise(x))
            for p in bp_positions
        },
    )


def normalize_labels(df: DataFrame, code_cell: int = 3, date_cell: int = 4) -> DataFrame:
    """'Portfolio Short Name' -> 'Portfolio Code' in D; 'Date' -> 'Reporting Date' in E."""
    return map_cells(
        df,
        {
            code_cell: lambda x: F.replace(x, F.lit("Portfolio Short Name"), F.lit("Portfolio Code")),
            date_cell: lambda x: F.replace(x, F.lit("Date"), F.lit("Reporting Date")),
        },
    )


def _regex_chain(x, rules):
    for old, new in rules:
        x = F.regexp_replace(x, old, new)
    return x


def value_rewrite_rules() -> dict[int, list[tuple[str, str]]]:
    """Per cell position, the ordered (regex, replacement) pairs of the value rewrite.

    B-D and G-I get every map entry in order. J-Q each get one rule: the
    header word of that column (without its '(bp)' part) becomes its curated
    name, so 'Active' in column L becomes 'Active_return'.
    """
    rules: dict[int, list[tuple[str, str]]] = {}
    for pos in (1, 2, 3, 6, 7, 8):
        rules[pos] = list(COLUMN_MAP)
    single = {
        9: ("Portfolio", "Portfolio_return"),
        10: ("Benchmark", "Benchmark_return"),
        11: ("Active", "Active_return"),
        12: ("Portfolio", "Portfolio_returncontribution"),
        13: ("Benchmark", "Benchmark_returncontribution"),
        14: ("Active", "Active_returncontribution"),
        15: ("Sector Allocation", "Sector_Allocation"),
        16: ("Security Selection", "Security_Selection"),
    }
    for pos, rule in single.items():
        rules[pos] = [rule]
    return rules


def rewrite_values(df: DataFrame) -> DataFrame:
    """Rewrite cell values with the column map, read as regular expressions.

    Later rules see the results of earlier ones; data cells are rewritten as
    well as headers, so a bucket called 'Active' becomes 'Active_weight'.
    """
    return map_cells(
        df,
        {pos: (lambda x, r=rules: _regex_chain(x, r)) for pos, rules in value_rewrite_rules().items()},
    )
