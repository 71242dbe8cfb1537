"""DuckDB reference SQL for the text readers. Used by the tests."""

from starloom.sources.tables import REFERENCE_COLUMNS

ALL_FIELDS_NUMERIC = r"list_bool_and([regexp_full_match(f, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') FOR f IN fields])"
LINES = r"""
    SELECT path, unnest(pieces) AS line, generate_subscripts(pieces, 1)::INT AS line_no
    FROM (SELECT path, regexp_split_to_array(content, '\r\n|\n|\r') AS pieces FROM {files})"""

_STAR_FIELDS = ", ".join(
    f"fields[{field_no}]::DOUBLE AS {name}"
    for field_no, name in enumerate(REFERENCE_COLUMNS, 1)
)

VALID_STAR_LINES = f"""
    SELECT path, line_no, {_STAR_FIELDS}
    FROM (SELECT *, [trim(field, ' ' || chr(9)) FOR field IN string_split(line, ',')] AS fields
          FROM ({LINES.format(files="csv_files")}))
    WHERE line_no > 1 AND len(fields) >= 8 AND {ALL_FIELDS_NUMERIC}"""
