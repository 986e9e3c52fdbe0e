"""Column expressions over sheet names and record keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetlake.layout import DIMENSIONS, EXCLUDED_KEY_LABELS, SHEET_PREFIX

SUFFIX_PATTERN = r"\(([0-9]+)\)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_name(name: Column | str) -> Column:
    """A sheet name without white space at either end, tabs and line ends included."""
    return F.trim(_col(name), F.lit(" \t\r\n"))


def time_lens_by_suffix(name: Column | str) -> Column:
    """MTD without a '(n)' suffix, QTD for '(1)', YTD for '(2)', NULL for others."""
    trimmed = trimmed_name(name)
    digits = F.regexp_extract(trimmed, SUFFIX_PATTERN, 1)
    return (
        F.when(digits == "", F.lit("MTD"))
        .when(digits == "1", F.lit("QTD"))
        .when(digits == "2", F.lit("YTD"))
    )


def time_lens_by_substring(name: Column | str) -> Column:
    """The looser rule: any '1' in the name is QTD, else any '2' YTD, else MTD."""
    n = _col(name)
    return (
        F.when(n.contains("1"), F.lit("QTD"))
        .when(n.contains("2"), F.lit("YTD"))
        .otherwise(F.lit("MTD"))
    )


def sheet_dimension(name: Column | str, prefix: str = SHEET_PREFIX) -> Column:
    """The sheet name without its lens suffix and report prefix, trimmed."""
    base = F.trim(F.regexp_replace(trimmed_name(name), SUFFIX_PATTERN, ""))
    return F.when(
        base.startswith(prefix), F.trim(F.substring(base, len(prefix) + 1, 1 << 20))
    ).otherwise(base)


def report_sheet_pattern(
    dimensions: tuple[str, ...] = DIMENSIONS, prefix: str = SHEET_PREFIX
) -> str:
    """Regex for a trimmed report sheet name: prefix, a dimension, optional '(n)'."""
    alts = "|".join(re.escape(d) for d in dimensions)
    return rf"^{re.escape(prefix)}({alts})\s*(\([0-9]+\))?$"


def is_report_sheet(name: Column | str, dimensions: tuple[str, ...] = DIMENSIONS) -> Column:
    """True when the trimmed name is a report sheet name."""
    return F.coalesce(
        trimmed_name(name).rlike(report_sheet_pattern(dimensions)), F.lit(False)
    )


def key_eligible(
    f1: Column | str, f2: Column | str, excluded: tuple[str, ...] = EXCLUDED_KEY_LABELS
) -> Column:
    """True when the first (or, if that is empty, second) filter level is a real label."""
    x = F.coalesce(F.nullif(_col(f1), F.lit("")), _col(f2))
    return F.coalesce((x != "") & ~x.isin(*excluded), F.lit(False))


def record_key(
    code: Column | str,
    date_txt: Column | str,
    lens: Column | str,
    f1: Column | str,
    f2: Column | str,
    eligible: Column,
) -> Column:
    """code_DATE_lens_F1[_F2]; a NULL F1 is an empty part, a NULL F2 is left out."""
    complete = _col(code).isNotNull() & _col(date_txt).isNotNull() & _col(lens).isNotNull()
    return F.when(
        eligible & complete,
        F.concat_ws(
            "_", _col(code), _col(date_txt), _col(lens), F.coalesce(_col(f1), F.lit("")), _col(f2)
        ),
    )
