"""Read-only DuckDB reference queries that reproduce the output of some batch jobs. Used by the tests."""

from starloom.calibration.plain_sql import CALIBRATED_ROWS, HEAD_FILE_VALUES
from starloom.catalog.plain_sql import CALIBRATION_FORMAT, REGION_MEMBERS
from starloom.functions.plain_sql import connected_components_sql, distance
from starloom.sources.plain_sql import ALL_FIELDS_NUMERIC, VALID_STAR_LINES, LINES

_STORED_COLUMNS = "COLUMNS(* EXCLUDE (path, row_no))"

VALID_DETECTION_LINES = f"""
    SELECT path, line_no, fields[1]::DOUBLE AS x, fields[2]::DOUBLE AS y,
        fields[3]::DOUBLE AS center_x, fields[4]::DOUBLE AS center_y, fields[5]::DOUBLE AS flux
    FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS fields FROM ({LINES.format(files="ascii_files")}))
    WHERE len(fields) >= 5 AND {ALL_FIELDS_NUMERIC}"""

CONVERTED_STAR_LISTS = f"""
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no)::INT AS row_no, {CALIBRATION_FORMAT}
    FROM ({VALID_STAR_LINES})"""

REFERENCE_ROWS_PER_REGION = f"""{REGION_MEMBERS}
    SELECT path, row_no, if(isnan({_STORED_COLUMNS}), NULL, {_STORED_COLUMNS}) FROM (
        SELECT path, row_number() OVER (PARTITION BY path ORDER BY source_id)::INT AS row_no, {CALIBRATION_FORMAT}
        FROM members)"""

REGISTER_WITH_SOLUTIONS = f"""{HEAD_FILE_VALUES}
    SELECT exposure_id, path, if(taken, ra, crval1) AS crval1, if(taken, dec, crval2) AS crval2,
        if(taken, rms1, NULL) AS astrrms1, if(taken, rms2, NULL) AS astrrms2, if(taken, modified_at, NULL) AS solved_at
    FROM (SELECT *, complete AND dec BETWEEN -90 AND 90 AS taken FROM recorded)"""

CALIBRATED_DETECTIONS = f"{CALIBRATED_ROWS} SELECT * EXCLUDE (high_sn) FROM calibrated"

MERGED_OBJECTS = f"""{CALIBRATED_ROWS},
    links AS MATERIALIZED (
        SELECT one.detection_id AS a, other.detection_id AS b
        FROM calibrated one JOIN calibrated other ON other.dec BETWEEN one.dec - 0.001 AND one.dec + 0.001
        WHERE 3600 * {distance("one.ra", "one.dec", "other.ra", "other.dec")} <= 2),
    sums AS (
        SELECT root AS object_id, count(*) AS n_detections, count(DISTINCT exposure_id) AS n_exposures,
            sum(cos(radians(dec)) * cos(radians(ra))) AS x, sum(cos(radians(dec)) * sin(radians(ra))) AS y,
            sum(sin(radians(dec))) AS z, min(source_id) AS source_id
        FROM {connected_components_sql("(SELECT detection_id AS node FROM calibrated)", "links")} JOIN calibrated ON node = detection_id
        GROUP BY root)
    SELECT object_id, n_detections, n_exposures, fmod(degrees(atan2(y, x)), 360) AS ra,
        degrees(atan2(z, sqrt(x * x + y * y))) AS dec, source_id
    FROM sums"""
