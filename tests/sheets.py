"""Building small sheet_rows frames by hand for tests."""

from __future__ import annotations

from sheetlake.layout import SHEET_ROWS_SCHEMA

HEADER = [
    "Description", "Filter Level 1", "Filter Level 2", "Filter Level 3", "Level", "CUSIP",
    "Portfolio", "Benchmark", "Active", "Portfolio (bp)", "Benchmark (bp)", "Active (bp)",
    "Portfolio (bp)", "Benchmark (bp)", "Active (bp)", "Sector Allocation (bp)", "Security Selection (bp)",
]


def row(a=None, b=None, c=None, d=None, e=None, f=None, i=None, l=None, **cols):
    """A 17-cell row from a few named columns (A-F, I, L, or any letter in cols)."""
    cells = [None] * 17
    for letter, value in dict(A=a, B=b, C=c, D=d, E=e, F=f, I=i, L=l, **cols).items():
        if value is not None:
            cells[ord(letter) - ord("A")] = value
    while cells and cells[-1] is None:
        cells.pop()
    return cells


def frame(spark, rows, path="t.zip!/Active_Attribution/PF0001.xlsx", sheet_index=0, sheet_name="ESG Active-CO2 Emissions "):
    """sheet_rows for one sheet from {row_num: cells}."""
    data = [(path, sheet_index, sheet_name, n, cells) for n, cells in rows.items()]
    return spark.createDataFrame(data, SHEET_ROWS_SCHEMA)


def golden_rows() -> dict[int, list]:
    """A hand-made report sheet (values invented for the test) covering the edge cases."""
    return {
        1: row(a="Report"),
        3: row(b="Layout", c="Portfolio Full Name", d="Portfolio Short Name", e="Date"),
        4: row(b="Sample layout", c="Sample Fund", d="PF0001", e="30-JUN-2021"),
        7: HEADER,
        8: row(a="Total", e="1", i="0", l="9"),
        9: row(a="Carbon", b="Carbon", e="2", i="0", l="9"),
        10: row(a="Low", b="Carbon", c="Low", e="3", i="-1", l="-0.5"),
        11: row(a="Active", b="Carbon", c="Active", e="3", i="-1.01", l="1000000.01"),
        12: row(a="Holding", b="Carbon", c="Active", d="X", e="4", i="2.5", l="1000000"),
        13: row(a="Other", b="Carbon", e="3", l="-"),
        15: row(a="Note"),
        16: row(a="Page", e="3"),
        17: row(a="End"),
    }
