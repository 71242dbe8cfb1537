"""A card-by-card FITS writer and reader, independent of the library's implementation."""

import math
import re
import struct

import numpy as np

EXTRACTOR_NAMES = """X_IMAGE Y_IMAGE XWIN_IMAGE YWIN_IMAGE FLUX_AUTO FLUXERR_AUTO
                     ERRAWIN_IMAGE ERRBWIN_IMAGE ERRTHETAWIN_IMAGE FLAGS FLAGS_WEIGHT""".split()
PIXEL_CODES = {8: "B", 16: "h", 32: "i", 64: "q", -32: "f", -64: "d"}
FORM_CODES = {"D": "d", "E": "f", "J": "i", "I": "h", "A": "s"}


def blocks(data, fill=b"\0"):
    return data + fill * (-len(data) % 2880)


def header(values, extra_cards=()):
    """Encode a header from preformatted values, omitting cards whose value is None."""
    cards = [
        f"{keyword:<8}= {value}"
        for keyword, value in values.items()
        if value is not None
    ]
    return blocks(
        "".join(card.ljust(80) for card in [*cards, *extra_cards, "END"]).encode(
            "latin-1"
        ),
        b" ",
    )


def encode_binary_table(name, column_formats, rows):
    layout = struct.Struct(
        ">"
        + "".join(
            tform[:-1] + FORM_CODES[tform[-1]] for tform in column_formats.values()
        )
    )
    values = dict(
        XTENSION="'BINTABLE'",
        BITPIX=8,
        NAXIS=2,
        NAXIS1=layout.size,
        NAXIS2=len(rows),
        PCOUNT=0,
        GCOUNT=1,
    )
    values["TFIELDS"] = len(column_formats)
    for field_no, (column, tform) in enumerate(column_formats.items(), 1):
        values |= {
            f"TTYPE{field_no}": f"'{column}'",
            f"TFORM{field_no}": f"'{tform}  ' / type",
        }
    data = b"".join(
        layout.pack(*(row[column] for column in column_formats)) for row in rows
    )
    return header(values | {"EXTNAME": f"'{name}'"}) + blocks(data)


def encode_ldac(image_header, column_formats, rows):
    imhead_hdu = encode_binary_table(
        "LDAC_IMHEAD", {"Cards": f"{len(image_header)}A"}, [{"Cards": image_header}]
    )
    return (
        header(dict(SIMPLE="T", BITPIX=8, NAXIS=0))
        + imhead_hdu
        + encode_binary_table("LDAC_OBJECTS", column_formats, rows)
    )


def read_cards(content, start=0):
    """Return the (keyword, value) pairs of the header at `start`, or None if it has no END card."""
    cards = []
    for offset in range(start, len(content) - 79, 80):
        card = content[offset : offset + 80].decode("latin-1")
        keyword = card[:8].rstrip(" ")
        if keyword == "END":
            return cards
        has_value = card[8:10] == "= " and keyword not in ("COMMENT", "HISTORY", "")
        cards.append(
            (keyword, _parse_card_value(card[10:].lstrip(" ")) if has_value else None)
        )
    return None


def read_primary_cards(content):
    return read_cards(content) if content[:8] == b"SIMPLE  " else None


def get_data_offset(cards):
    return math.ceil((len(cards) + 1) / 36) * 2880


def parse_number(text):
    if text is None or not re.fullmatch(
        r"[-+]?(\d+\.?\d*|\.\d+)([eEdD][-+]?\d+)?", text, re.ASCII
    ):
        return None
    return float(text.lower().replace("d", "e"))


def parse_typed_header(cards):
    values = dict(cards)
    row = {}
    for name in ("bitpix", "naxis", "naxis1", "naxis2"):
        value = parse_number(values.get(name.upper()))
        row[name] = (
            int(value)
            if value is not None and value.is_integer() and abs(value) < 2**31
            else None
        )
    row |= {
        name: _strip_spaces(values.get(name.upper())) for name in ("ctype1", "ctype2")
    }
    row |= {
        name: parse_number(values.get(name.upper()))
        for name in ("crval1", "crval2", "crpix1", "crpix2")
    }
    indices = [(1, 1), (1, 2), (2, 1), (2, 2)]
    for i, j in indices:
        if any(f"CD{k}_{m}" in values for k, m in indices):
            factors = [parse_number(values.get(f"CD{i}_{j}", "0"))]
        else:
            factors = [
                parse_number(values.get(f"CDELT{i}", "1")),
                parse_number(values.get(f"PC{i}_{j}", str(int(i == j)))),
            ]
        row[f"cd{i}_{j}"] = None if None in factors else math.prod(factors)
    return row | {
        "band": _strip_spaces(values.get("FILTER")),
        "exptime": parse_number(values.get("EXPTIME")),
    }


def is_valid_wcs(row):
    wcs_params = [
        row[name]
        for name in "crval1 crval2 crpix1 crpix2 cd1_1 cd1_2 cd2_1 cd2_2".split()
    ]
    return (
        (_strip_spaces(row["ctype1"]), _strip_spaces(row["ctype2"]))
        in (("RA---TAN", "DEC--TAN"), ("RA---SIN", "DEC--SIN"))
        and all(value is not None and math.isfinite(value) for value in wcs_params)
        and abs(row["crval2"]) <= 90
        and row["cd1_1"] * row["cd2_2"] != row["cd1_2"] * row["cd2_1"]
    )


def image_status(content):
    cards = read_primary_cards(content)
    if cards is None:
        return "no_header"
    for name in ("CTYPE", "CRVAL", "CRPIX"):
        if not {name + "1", name + "2"} <= dict(cards).keys():
            return f"no_{name.lower()}"
    row = parse_typed_header(cards)
    if not is_valid_wcs(row):
        return "bad_wcs"
    if (
        row["naxis"] != 2
        or min(row["naxis1"] or 0, row["naxis2"] or 0) <= 0
        or row["bitpix"] not in PIXEL_CODES
    ):
        return "bad_data"
    required_bytes = row["naxis1"] * row["naxis2"] * abs(row["bitpix"]) // 8
    return (
        "ok" if len(content) - get_data_offset(cards) >= required_bytes else "bad_data"
    )


def read_pixels(content):
    cards = read_primary_cards(content)
    row = parse_typed_header(cards)
    values = dict(cards)
    raw_pixels = struct.unpack_from(
        f">{row['naxis1'] * row['naxis2']}{PIXEL_CODES[row['bitpix']]}",
        content,
        get_data_offset(cards),
    )
    bzero = parse_number(values.get("BZERO"))
    bscale = parse_number(values.get("BSCALE"))
    pixels = (bzero or 0) + (1 if bscale is None else bscale) * np.array(
        raw_pixels, float
    ).reshape(row["naxis2"], -1)
    return np.where(np.isfinite(pixels), pixels, np.nan)


def read_tables(content):
    """Return a file's binary tables as name -> (header values, rows), skipping truncated tables."""
    tables = {}
    offset = 0
    cards = read_primary_cards(content)
    while cards is not None:
        values, offset = dict(cards), offset + get_data_offset(cards)
        size = (
            int(values["NAXIS1"]) * int(values["NAXIS2"])
            if values["NAXIS"] != "0"
            else 0
        )
        data = content[offset : offset + size]
        if values.get("XTENSION") == "BINTABLE" and len(data) == size:
            fields = range(1, int(values["TFIELDS"]) + 1)
            layout = ">" + "".join(
                values[f"TFORM{n}"][:-1] + FORM_CODES[values[f"TFORM{n}"][-1]]
                for n in fields
            )
            names = [values[f"TTYPE{n}"] for n in fields]
            tables[values["EXTNAME"]] = values, [
                dict(zip(names, row)) for row in struct.iter_unpack(layout, data)
            ]
        offset += math.ceil(size / 2880) * 2880
        cards = read_cards(content, offset)
    return tables


def read_catalog(content):
    """Return the image header and rows of an LDAC catalogue, or None if it is unreadable."""
    tables = read_tables(content)
    if not {"LDAC_IMHEAD", "LDAC_OBJECTS"} <= tables.keys():
        return None
    values, rows = tables["LDAC_OBJECTS"]
    (image_header,) = tables["LDAC_IMHEAD"][1][0].values()
    return (
        (image_header, rows) if set(EXTRACTOR_NAMES) <= set(values.values()) else None
    )


def _strip_spaces(text):
    return None if text is None else text.strip(" ")


def _parse_card_value(field):
    if not field.startswith("'"):
        return field.split("/")[0].strip(" ") or None
    text, position = "", 1
    while position < len(field):
        if field[position] == "'" and field[position + 1 : position + 2] != "'":
            return text.rstrip(" ")
        text += field[position]
        position += 2 if field[position] == "'" else 1
    return None
