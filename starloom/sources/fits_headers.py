"""Parse and validate FITS headers in the JVM: header cards, typed values and image validation errors."""

from pyspark.sql import DataFrame

from starloom.functions.numbers import DECIMAL, finite_or_null, positive_or_null
from starloom.functions.wcs import IS_TAN, MATRIX_COLUMNS, VALID_WCS
from starloom.plans.steps import Sql, add_columns, add_columns_with_barrier

CARD_BYTES = 80
BLOCK_BYTES = 2880

# Maps each BITPIX value to its NumPy dtype.
PIXEL_TYPES = {8: "u1", 16: ">i2", 32: ">i4", 64: ">i8", -32: ">f4", -64: ">f8"}

# Matches complete cards from SIMPLE up to the first complete END card.
HEADER_PATTERN = r"(?s)\A(SIMPLE  .{72}(?:.{80})*?)END {5}.{72}"
# Matches a quoted value up to its closing quote; a doubled quote is an escaped quote.
QUOTED_STRING_PATTERN = r"\A *\x27((?:[^\x27]|\x27\x27)*+)\x27"

# Most headers fit in this many bytes. The rest of a file is decoded only if no header ends within them.
TYPICAL_HEADER_BYTES = 2 * BLOCK_BYTES

INTEGER_COLUMNS = ("bitpix", "naxis", "naxis1", "naxis2")
FLOAT_COLUMNS = ("crval1", "crval2", "crpix1", "crpix2", "exptime")
TEXT_KEYWORDS = {"ctype1": "CTYPE1", "ctype2": "CTYPE2", "band": "FILTER"}

# Keywords of the pixel-to-plane matrix, with the FITS standard defaults for missing cards.
CD_DEFAULTS = {"CD1_1": 0, "CD1_2": 0, "CD2_1": 0, "CD2_2": 0}
PC_DEFAULTS = {"PC1_1": 1, "PC1_2": 0, "PC2_1": 0, "PC2_2": 1}
MATRIX_DEFAULTS = CD_DEFAULTS | PC_DEFAULTS | {"CDELT1": 1, "CDELT2": 1}

KEYWORDS = (
    *MATRIX_DEFAULTS,
    *(name.upper() for name in INTEGER_COLUMNS + FLOAT_COLUMNS),
    *TEXT_KEYWORDS.values(),
    *("BSCALE", "BZERO", "GAIN", "SATURATE"),
)
HEADER_COLUMNS = (
    *INTEGER_COLUMNS,
    *("ctype1", "ctype2", "crval1", "crval2", "crpix1", "crpix2"),
    *MATRIX_COLUMNS,
    *("band", "exptime"),
)


def parse_header_cards(files: DataFrame) -> DataFrame:
    """Return one row per card of each file's primary header: path, card_no, keyword and value."""
    cards = _with_header_text(files, "content").selectExpr(
        "path", f"posexplode({_split_cards()}) AS (position, card)"
    )
    return cards.selectExpr(
        "path",
        "position + 1 AS card_no",
        f"{_parse_keyword('card')} AS keyword",
        f"{_parse_value('card')} AS value",
    )


def with_header(files: DataFrame, content_column: str = "content") -> DataFrame:
    """Parse the header at the start of the binary `content_column` and add its values as typed columns.

    Adds `HEADER_COLUMNS`, is_tan, bscale, bzero, gain, saturate, data_offset and wcs_fault (the first WCS
    validation error, or null). If a keyword is duplicated, its last card is used. Missing or unparseable
    values are null, as is a non-positive gain.
    """
    typed = add_columns(
        _with_value_lists(_with_header_text(files, content_column)),
        **{name: _lookup_keyword("wholes", name.upper()) for name in INTEGER_COLUMNS},
        **{name: _lookup_keyword("numbers", name.upper()) for name in FLOAT_COLUMNS},
        **{
            name: f"trim({_lookup_keyword('texts', keyword)})"
            for name, keyword in TEXT_KEYWORDS.items()
        },
        **{name: _lookup_keyword("matrix", name.upper()) for name in MATRIX_COLUMNS},
        bscale=f"coalesce({_lookup_keyword('numbers', 'BSCALE')}, 1)",
        bzero=f"coalesce({_lookup_keyword('numbers', 'BZERO')}, 0)",
        gain=positive_or_null(_lookup_keyword("numbers", "GAIN")),
        saturate=finite_or_null(_lookup_keyword("numbers", "SATURATE")),
    )
    validated = add_columns_with_barrier(
        typed,
        is_tan=IS_TAN,
        wcs_fault=f"coalesce(absence, if({VALID_WCS}, NULL, 'bad_wcs'))",
    )
    return validated.drop("texts", "numbers", "wholes", "matrix", "absence")


def checked_images(files: DataFrame) -> DataFrame:
    """Validate image files, adding typed header columns and `fault` (the first validation error, or null)."""
    has_valid_data = f"""naxis = 2 AND naxis1 > 0 AND naxis2 > 0 AND bitpix IN ({", ".join(map(str, PIXEL_TYPES))})
                     AND n_bytes - data_offset >= abs(double(bitpix)) / 8 * naxis1 * naxis2"""
    # Compute the size first, so that header-only queries do not carry the pixel data through every step.
    files_with_size = add_columns(files, n_bytes="length(content)")
    return add_columns_with_barrier(
        with_header(files_with_size),
        fault=f"coalesce(wcs_fault, if({has_valid_data}, NULL, 'bad_data'))",
    )


def filter_valid_images(files: DataFrame) -> DataFrame:
    """Return the image files that pass validation, with their typed header columns."""
    return checked_images(files).filter("fault IS NULL")


def _with_header_text(files: DataFrame, content_column: str) -> DataFrame:
    """Add `header`: the cards before END as a single string, empty if the file has no header."""

    def extract_header(data: Sql) -> Sql:
        return f"get(regexp_extract_all(decode({data}, 'ISO-8859-1'), r'{HEADER_PATTERN}', 1), 0)"

    header_expr = f"coalesce({extract_header(f'substring({content_column}, 1, {TYPICAL_HEADER_BYTES})')}, {extract_header(content_column)}, '')"
    return add_columns_with_barrier(files, header=header_expr)


def _with_value_lists(headers: DataFrame) -> DataFrame:
    """Replace `header` with value arrays in `KEYWORDS` order: texts (string), numbers (double) and wholes (int).

    Also adds matrix, data_offset and `absence`, the error code for a missing header or WCS card.
    """
    cards = add_columns_with_barrier(
        headers,
        _last_first=f"reverse({_split_cards()})",
        last_first="_last_first",
        keywords=f"transform(_last_first, card -> {_parse_keyword('card')})",
        data_offset=f"ceil((length(nullif(header, '')) + {CARD_BYTES}) / {BLOCK_BYTES}) * {BLOCK_BYTES}",
    )
    keyword_literals = ", ".join(f"'{keyword}'" for keyword in KEYWORDS)
    defaults = ", ".join(f"{value}D" for value in MATRIX_DEFAULTS.values())
    missing_card_cases = " ".join(
        f"WHEN {_lookup_keyword('_cards', name + axis)} IS NULL THEN 'no_{name.lower()}'"
        for name in ("CTYPE", "CRVAL", "CRPIX")
        for axis in "12"
    )
    return add_columns_with_barrier(
        cards,
        _cards=f"transform(array({keyword_literals}), keyword -> get(last_first, int(array_position(keywords, keyword)) - 1))",
        _texts=f"transform(_cards, card -> if(card IS NULL, NULL, {_parse_value('card')}))",
        _numbers=f"transform(_texts, text -> {_parse_number('text')})",
        _factors=f"transform(array({defaults}), (assumed, i) -> if(_cards[i] IS NULL, assumed, _numbers[i]))",
        texts="_texts",
        numbers="_numbers",
        wholes="transform(_numbers, number -> if(number % 1 = 0, try_cast(number AS int), NULL))",
        matrix=f"if(exists(slice(_cards, 1, {len(CD_DEFAULTS)}), card -> card IS NOT NULL), _factors, {_scaled_pc_matrix()})",
        absence=f"CASE WHEN data_offset IS NULL THEN 'no_header' {missing_card_cases} END",
    ).drop("header", "last_first", "keywords")


def _split_cards() -> Sql:
    return f"regexp_extract_all(header, '(?s).{{{CARD_BYTES}}}', 0)"


def _parse_keyword(card: Sql) -> Sql:
    return f"rtrim(substring({card}, 1, 8))"


def _parse_value(card: Sql) -> Sql:
    field = f"substring({card}, 11)"
    quoted = f"get(regexp_extract_all({field}, r'{QUOTED_STRING_PATTERN}', 1), 0)"
    return f"""
        CASE WHEN substring({card}, 9, 2) != '= ' OR {_parse_keyword(card)} IN ('COMMENT', 'HISTORY', '') THEN NULL
             WHEN startswith(ltrim({field}), chr(39)) THEN rtrim(replace({quoted}, repeat(chr(39), 2), chr(39)))
             ELSE nullif(trim(substring_index({field}, '/', 1)), '')
        END"""


def _parse_number(text: Sql) -> Sql:
    normalised = f"translate({text}, 'dD', 'eE')"
    return rf"if({normalised} RLIKE r'\A{DECIMAL}\z', double({normalised}), NULL)"


def _lookup_keyword(array_column: str, keyword: str) -> Sql:
    return f"get({array_column}, {KEYWORDS.index(keyword)})"


def _scaled_pc_matrix() -> Sql:
    """Build the matrix expression CDELTi * PCi_j, used for headers with no CDi_j cards."""
    entries = (
        f"{_lookup_keyword('_factors', f'CDELT{i}')} * {_lookup_keyword('_factors', f'PC{i}_{j}')}"
        for i in "12"
        for j in "12"
    )
    return f"array({', '.join(entries)})"
