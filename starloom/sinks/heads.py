"""Write solutions as header text files, which other programs use to override an image's own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.calibration.distortion import DEGREE
from starloom.functions.paths import SOLUTION_SUFFIX
from starloom.functions.sphere import ARCSEC_PER_DEGREE
from starloom.functions.wcs import MATRIX_COLUMNS, SIP_CARDS, TPV_CARDS
from starloom.plans.steps import Sql, add_columns
from starloom.sinks.folders import publish_files
from starloom.sources.text import ZEROPOINT_CARD

CARD_COMMENTS = {
    "crval1": "World coordinate on axis 1",
    "crval2": "World coordinate on axis 2",
    "astrrms1": "Astrometric scatter on axis 1",
    "astrrms2": "Astrometric scatter on axis 2",
}


def write_heads(solutions: DataFrame, folder: str) -> str:
    """Publish <exposure_id>.head for each solved exposure. Values use 17 significant digits to round-trip exactly."""
    return _publish_heads(
        solutions,
        "exposure_id",
        [_format_card(name, name, text) for name, text in CARD_COMMENTS.items()],
        folder,
    )


def write_sip_heads(solutions: DataFrame, folder: str) -> str:
    """Publish <stem>.head with the complete WCS of each solved frame, using the SIP distortion convention."""
    order_cards = [f"'{prefix}_ORDER = {DEGREE:>20}'" for prefix in "AB"]
    cards = (
        _build_wcs_cards("if(is_tan, 'TAN-SIP', 'SIN-SIP')", SIP_CARDS) + order_cards
    )
    rms_exprs = {
        f"astrrms{n}": f"rms_{axis} / {ARCSEC_PER_DEGREE}"
        for n, axis in enumerate("uv", 1)
    }
    return _publish_heads(add_columns(solutions, **rms_exprs), "stem", cards, folder)


def write_tpv_heads(solutions: DataFrame, folder: str) -> str:
    """Publish <stem>.head with each solved frame's complete WCS, PV distortion cards and zero point, if any.

    The TPV convention covers only the gnomonic projection. An orthographic frame stays SIN and gets the same cards.
    """
    cards = _build_wcs_cards("if(is_tan, 'TPV', 'SIN')", TPV_CARDS)
    return _publish_heads(
        solutions,
        "stem",
        [*cards, _format_card(ZEROPOINT_CARD, "zeropoint", "Magnitude zero point")],
        folder,
    )


def _build_wcs_cards(
    projection: Sql, distortion_keywords: Mapping[str, Sequence[str]]
) -> list[Sql]:
    axes = enumerate(("RA---", "DEC--"), 1)
    cards = [
        f"""format_string("CTYPE{axis}  = '{name}%s'", {projection})"""
        for axis, name in axes
    ]
    cards += [_format_card(name, name, text) for name, text in CARD_COMMENTS.items()]
    cards += [
        _format_card(name, name, "Reference pixel") for name in ("crpix1", "crpix2")
    ]
    cards += [_format_card(name, name, "Degrees per pixel") for name in MATRIX_COLUMNS]
    for column, keywords in distortion_keywords.items():
        cards += [
            _format_card(keyword, f"{column}[{n}]", "Distortion term")
            for n, keyword in enumerate(keywords)
        ]
    return cards


def _format_card(keyword: str, value: Sql, comment: str) -> Sql:
    """Build a SQL expression that formats a header card. A null value yields null, so the card is omitted."""
    return f"if({value} IS NULL, NULL, format_string('{keyword.upper():<8}= %24.16E / {comment}', {value}))"


def _publish_heads(
    solutions: DataFrame, stem: Sql, cards: list[Sql], folder: str
) -> str:
    files = solutions.filter("status = 'ok'").selectExpr(
        f"concat({stem}, '{SOLUTION_SUFFIX}') AS name",
        "0 AS part_no",
        rf"binary(concat_ws('\n', {', '.join(cards)}, 'END\n')) AS content",
    )
    return publish_files(files, folder)
