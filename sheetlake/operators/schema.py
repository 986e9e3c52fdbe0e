"""Naming and typing report cells: positional schema, header resolution, renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions.values import apply_range_rule, level_value, measure_decimal, measure_double, number_text
from sheetlake.layout import CELL_COLUMNS, COLUMN_MAP, HEADER_MARKER, MEASURES, MEASURE_TYPE
from sheetlake.operators.rows import SHEET_KEY, cell


def typed_cells(
    columns: tuple[str, ...] = CELL_COLUMNS,
    measures: tuple[str, ...] = MEASURES,
    level_column: str = "Level",
) -> list:
    """Expressions naming cells[0..n-1] by position and typing Level and measures."""
    exprs = []
    for i, name in enumerate(columns):
        c = cell(i)
        if name == level_column:
            c = level_value(c)
        elif name in measures:
            c = measure_decimal(c)
        exprs.append(c.alias(name))
    return exprs


def raw_cells(columns: tuple[str, ...] = CELL_COLUMNS) -> list:
    """Cells named by position, kept as text (NULL beyond the row's end)."""
    return [cell(i).alias(name) for i, name in enumerate(columns)]


def apply_schema(df: DataFrame, keep: tuple[str, ...] = ("source_path", "sheet_index", "row_num")) -> DataFrame:
    """One row per input row with the 17 cells named and typed; extra cells ignored."""
    return df.select(*keep, *typed_cells())


def _bounded(df: DataFrame, low, high, keep, measures) -> DataFrame:
    pos = [CELL_COLUMNS.index(m) for m in measures]
    parsed = df.select(
        *keep,
        *[number_text(cell(i)).alias(f"_t{i}") for i in pos],
        *[measure_double(cell(i)).alias(f"_d{i}") for i in pos],
    )
    return parsed.select(
        *keep,
        *[apply_range_rule(f"_t{i}", f"_d{i}", low, high).alias(m) for i, m in zip(pos, measures)],
    )


def zero_out_of_range(
    df: DataFrame,
    low: float | None = -1.0,
    high: float | None = 1_000_000.0,
    keep: tuple[str, ...] = ("source_path", "sheet_index", "row_num"),
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """The 11 measures typed, with values below ``low`` or above ``high`` set to 0."""
    return _bounded(df, low, high, keep, measures)


def zero_above_ceiling(
    df: DataFrame,
    high: float = 1_000_000.0,
    keep: tuple[str, ...] = ("source_path", "sheet_index", "row_num"),
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """The literal reading of the range rule: only values above ``high`` become 0."""
    return _bounded(df, None, high, keep, measures)


def resolve_headers(df: DataFrame, marker: str = HEADER_MARKER, marker_cell: int = 3) -> DataFrame:
    """Each sheet's header row exploded to (position, name), repeats told apart.

    The header row is the sheet's first row whose column D equals ``marker``.
    A text seen k times earlier in the row is named 'text.k', the way
    spreadsheet readers tell duplicate headers apart.
    """
    headers = (
        df.filter(cell(marker_cell) == marker)
        .groupBy(*SHEET_KEY)
        .agg(F.min_by("cells", "row_num").alias("cells"))
    )
    exploded = headers.select(*SHEET_KEY, F.posexplode_outer("cells").alias("position", "text"))
    earlier = Window.partitionBy(*SHEET_KEY, "text").orderBy("position")
    k = F.row_number().over(earlier) - 1
    name = F.when(F.col("text").isNull(), F.lit(None)).when(
        k == 0, F.col("text")
    ).otherwise(F.concat(F.col("text"), F.lit("."), k.cast("string")))
    return exploded.filter(F.col("position").isNotNull()).select(
        *SHEET_KEY, "position", name.alias("name")
    )


def rename_map_expr(name, mapping: tuple[tuple[str, str], ...] = COLUMN_MAP):
    """Map each name once, from its original text; unmapped names are kept."""
    out = name
    for old, new in reversed(mapping):
        out = F.when(name == old, F.lit(new)).otherwise(out)
    return out


def rename_columns(headers: DataFrame, mapping: tuple[tuple[str, str], ...] = COLUMN_MAP) -> DataFrame:
    """Add ``new_name``: the curated column name of each resolved header."""
    return headers.withColumn("new_name", rename_map_expr(F.col("name"), mapping))


def rename_frame_columns(df: DataFrame, mapping: tuple[tuple[str, str], ...] = COLUMN_MAP) -> DataFrame:
    """Rename a frame's columns by the map all at once (``toDF``), not in sequence."""
    lookup = dict(mapping)
    return df.toDF(*[lookup.get(c, c) for c in df.columns])


__all__ = [
    "apply_schema",
    "raw_cells",
    "rename_columns",
    "rename_frame_columns",
    "resolve_headers",
    "typed_cells",
    "zero_above_ceiling",
    "zero_out_of_range",
    "MEASURE_TYPE",
]
