"""File name expressions: base names, stems, and catalogue names that encode a sky region."""

from pyspark.sql import DataFrame

from starloom.functions.numbers import DECIMAL, is_finite
from starloom.functions.sphere import pad_radius
from starloom.plans.steps import Sql, add_columns, add_columns_with_barrier

IMAGE_SUFFIX = ".fits"
CATALOG_SUFFIX = ".ldac"
SOLUTION_SUFFIX = ".head"

# Matches stem#ra#dec#radius.ldac. The stem may itself contain '#', so the numbers are the last three fields.
REGION_NAME_PATTERN = rf"(?s)\A(.+)#({DECIMAL})#({DECIMAL})#({DECIMAL})\.ldac\z"


def base_name(path: Sql = "path") -> Sql:
    """Return the part of the path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def has_suffix(suffix: str, path: Sql = "path") -> Sql:
    """Check that the path ends with `suffix` (case-sensitive)."""
    return f"endswith({path}, '{suffix}')"


def stem(suffix: str, path: Sql = "path") -> Sql:
    """Return the base name without the trailing `suffix`, or null if the suffix does not match."""
    file_name = base_name(path)
    return f"if({has_suffix(suffix, path)}, left({file_name}, length({file_name}) - {len(suffix)}), NULL)"


def format_region_name(file_stem: Sql, ra: Sql, dec: Sql, radius: Sql) -> Sql:
    """Build the catalogue file name for an image's region. Spark's double-to-string cast round-trips exactly."""
    return f"concat({file_stem}, '#', string({ra}), '#', string({dec}), '#', string({radius}), '{CATALOG_SUFFIX}')"


def image_stem(path: Sql = "path") -> Sql:
    """Extract the image stem from a catalogue file name built by `format_region_name`."""
    return rf"regexp_replace({base_name(path)}, r'(#[^#]*){{3}}\z', '')"


def with_named_region(files: DataFrame) -> DataFrame:
    """Add stem, center_ra, center_dec, radius and search_radius from the file name; all null if it is invalid."""

    def extract_group(group_index: int) -> Sql:
        return f"regexp_extract({base_name()}, r'{REGION_NAME_PATTERN}', {group_index})"

    parsed = add_columns_with_barrier(
        files,
        _ra=f"try_cast({extract_group(2)} AS double)",
        _dec=f"try_cast({extract_group(3)} AS double)",
        _radius=f"try_cast({extract_group(4)} AS double)",
        _good=f"{is_finite('_ra', '_radius')} AND abs(_dec) <= 90 AND _radius >= 0",
        stem=f"if(_good, {extract_group(1)}, NULL)",
        center_ra="if(_good, _ra, NULL)",
        center_dec="if(_good, _dec, NULL)",
        radius="if(_good, _radius, NULL)",
    )
    return add_columns(parsed, search_radius=pad_radius("radius"))
