"""Parsers for line-based formats: CSV star lists, text detection lists and solution headers.

A malformed line never affects other lines. The parsers keep every line and flag valid ones in the
`good` column, so that callers can quarantine the rest.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.functions.numbers import DECIMAL
from starloom.functions.wcs import MATRIX_COLUMNS
from starloom.plans.steps import (
    Sql,
    add_columns,
    add_columns_with_barrier,
    aggregate_by,
)
from starloom.sources.tables import REFERENCE_COLUMNS

ASCII_COLUMNS = ("x", "y", "center_x", "center_y", "flux")

CSV_FIELD_PATTERN = rf"[ \t]*+{DECIMAL}[ \t]*+"
CSV_LINE_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(REFERENCE_COLUMNS) - 1},}}+\z"
ASCII_LINE_PATTERN = (
    rf"\A *+{DECIMAL}(?: ++{DECIMAL}){{{len(ASCII_COLUMNS) - 1},}}+ *\z"
)

# Maps each solution card to the required prefix of its comment.
SOLUTION_CARDS = {
    "crval1": "World",
    "crval2": "World",
    "astrrms1": "Astrom",
    "astrrms2": "Astrom",
}
ZEROPOINT_CARD = "MAGZEROP"

LINE_START_PATTERN = r"(?<![^\r\n])"


def explode_lines(files: DataFrame) -> DataFrame:
    """Split files on LF, CRLF or CR into rows of path, 1-based line_no and line. A trailing newline adds no row."""
    normalised = add_columns_with_barrier(
        files, text=r"replace(replace(content, '\r\n', '\n'), '\r', '\n')"
    ).filter("text != ''")
    lines = r"split(left(text, length(text) - int(endswith(text, '\n'))), '\n')"
    exploded = normalised.selectExpr("path", f"posexplode({lines}) AS (position, line)")
    return exploded.selectExpr("path", "position + 1 AS line_no", "line")


def parse_star_lists(files: DataFrame) -> DataFrame:
    """Parse CSV star lists into the reference columns and a `good` flag, skipping the header line.

    A line is valid if it has enough fields and all of them, including any extra ones, are plain numbers.
    """
    return _parse_numbers(
        explode_lines(files).filter("line_no > 1"),
        CSV_LINE_PATTERN,
        "split(line, ',')",
        REFERENCE_COLUMNS,
    )


def parse_detection_lists(files: DataFrame) -> DataFrame:
    """Parse text detection lists into `ASCII_COLUMNS` and a `good` flag, skipping comment lines."""
    lines = explode_lines(files).filter("NOT startswith(line, '#')")
    return _parse_numbers(
        lines, ASCII_LINE_PATTERN, "array_remove(split(line, ' '), '')", ASCII_COLUMNS
    )


def count_lines_by_validity(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count valid and invalid lines per file, including files with no parsed lines."""
    lines = parsed.select("path", "good").unionByName(
        files.select("path"), allowMissingColumns=True
    )
    return aggregate_by(
        lines, ["path"], n_good="count_if(good)", n_bad="count_if(NOT good)"
    )


def parse_solutions(files: DataFrame) -> DataFrame:
    """Extract the last value of each of `SOLUTION_CARDS` per file (null if missing), and add a `complete` flag."""
    values = add_columns_with_barrier(
        files,
        **{
            name: _extract_last_number(name, f" */ *{comment}")
            for name, comment in SOLUTION_CARDS.items()
        },
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in SOLUTION_CARDS)
    return add_columns(values.drop("content"), complete=is_complete)


def parse_wcs_heads(
    files: DataFrame, distortion_cards: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse each solution file's WCS, scatter and zeropoint, plus one array per group of `distortion_cards`.

    Missing distortion terms default to zero; other missing values are null.
    """
    terms = {
        name: (f"coalesce({_extract_last_number(card)}, 0)" for card in cards)
        for name, cards in distortion_cards.items()
    }
    return add_columns_with_barrier(
        files,
        is_tan=f"NOT content RLIKE r'{LINE_START_PATTERN}CTYPE1 *= *.RA---SIN'",
        **{
            name: _extract_last_number(name)
            for name in (*SOLUTION_CARDS, "crpix1", "crpix2", *MATRIX_COLUMNS)
        },
        **{name: f"array({', '.join(values)})" for name, values in terms.items()},
        zeropoint=_extract_last_number(ZEROPOINT_CARD),
    ).drop("content")


def _extract_last_number(keyword: str, suffix_pattern: str = "") -> Sql:
    card_pattern = (
        f"{LINE_START_PATTERN}{keyword.upper()} *= *({DECIMAL}){suffix_pattern}"
    )
    return (
        f"double(try_element_at(regexp_extract_all(content, r'{card_pattern}', 1), -1))"
    )


def _parse_numbers(
    lines: DataFrame, line_pattern: str, fields: Sql, columns: Sequence[str]
) -> DataFrame:
    validated = add_columns_with_barrier(lines, good=f"line RLIKE r'{line_pattern}'")
    numeric_columns = {
        name: f"double(_fields[{index}])" for index, name in enumerate(columns)
    }
    return add_columns(
        validated, _fields=f"if(good, {fields}, NULL)", **numeric_columns
    )
