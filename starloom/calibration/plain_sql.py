"""Brute-force DuckDB SQL reference implementations of the calibration queries, used by the tests."""

from starloom.functions.plain_sql import (
    connected_components_sql,
    distance,
    pixel_plane,
    sky_plane,
    to_sky,
)

_STAR_U, _STAR_V = sky_plane("ra", "dec")
_DETECTION_U, _DETECTION_V = pixel_plane("xwin_image", "ywin_image")
_PIXEL = f"""crpix1 + (cd2_2 * {_STAR_U} - cd1_2 * {_STAR_V}) / (cd1_1 * cd2_2 - cd1_2 * cd2_1) AS x,
             crpix2 + (cd1_1 * {_STAR_V} - cd2_1 * {_STAR_U}) / (cd1_1 * cd2_2 - cd1_2 * cd2_1) AS y"""
_ON_FRAME = "x >= 0.5 AND x < naxis1 + 0.5 AND y >= 0.5 AND y < naxis2 + 0.5"
_NEAR_FRAME = (
    "dec BETWEEN center_dec - 3 * search_radius AND center_dec + 3 * search_radius"
)

SELECTED_DETECTIONS = """
    SELECT DISTINCT detection_id, exposure_id, flux_auto / fluxerr_auto AS snr, snr >= 100 AS high_sn FROM detections
    WHERE isfinite(flux_auto) AND isfinite(fluxerr_auto) AND fluxerr_auto > 0 AND snr >= 10"""

_FRAMES = f"""
    WITH sound AS MATERIALIZED (
        SELECT * EXCLUDE (remarks), trim(ctype1) = 'RA---TAN' AS is_tan FROM exposures
        WHERE trim(ctype1) || '|' || trim(ctype2) IN ('RA---TAN|DEC--TAN', 'RA---SIN|DEC--SIN')
            AND isfinite(crval1 + crpix1 + crpix2 + cd1_1 + cd1_2 + cd2_1 + cd2_2) AND crval2 BETWEEN -90 AND 90
            AND cd1_1 * cd2_2 != cd1_2 * cd2_1 AND naxis1 > 0 AND naxis2 > 0),
    frames AS MATERIALIZED (
        SELECT *, {distance("center_ra", "center_dec", "corner_ra", "corner_dec")} + 1 / 60 AS search_radius
        FROM (SELECT *, {to_sky(*pixel_plane("(naxis1 + 1) / 2", "(naxis2 + 1) / 2"), "center_ra", "center_dec")},
                  {to_sky(*pixel_plane("0", "0"), "corner_ra", "corner_dec")} FROM sound)
        WHERE search_radius IS NOT NULL)"""

_PROJECTED_DETECTIONS = f"""{_FRAMES},
    in_plane AS MATERIALIZED (
        SELECT *, {_DETECTION_U} AS u, {_DETECTION_V} AS v
        FROM (SELECT DISTINCT * FROM detections) JOIN frames USING (exposure_id)
        WHERE isfinite(xwin_image) AND isfinite(ywin_image)),
    placed AS MATERIALIZED (SELECT *, {to_sky("u", "v", "ra", "dec")} FROM in_plane WHERE dec IS NOT NULL)"""

MATCHED_PAIRS = f"""{_PROJECTED_DETECTIONS},
    selected AS MATERIALIZED (SELECT * FROM placed JOIN ({SELECTED_DETECTIONS}) USING (detection_id, exposure_id)),
    refs AS MATERIALIZED (
        SELECT exposure_id, source_id, ra AS star_ra, dec AS star_dec, phot_g_mean_flux, phot_g_mean_mag,
            {_STAR_U} AS star_u, {_STAR_V} AS star_v
        FROM frames JOIN stars ON {_NEAR_FRAME}
        WHERE {distance("center_ra", "center_dec", "ra", "dec")} < search_radius),
    nearest AS (
        SELECT *, 3600 * {distance("ra", "dec", "star_ra", "star_dec")} AS separation,
            3600 * (star_u - u) AS du, 3600 * (star_v - v) AS dv
        FROM selected JOIN refs USING (exposure_id) WHERE abs(dec - star_dec) < 0.001 AND separation <= 2
        QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY separation, source_id) = 1),
    pairs AS MATERIALIZED (
        SELECT *,
            row_number() OVER (PARTITION BY exposure_id, source_id ORDER BY separation, detection_id) = 1 AS is_best
        FROM nearest),
    shifts AS MATERIALIZED (
        SELECT exposure_id, count(*) AS n_matched, avg(du) AS shift_u, avg(dv) AS shift_v,
            stddev_pop(du) / 3600 AS astrrms1, stddev_pop(dv) / 3600 AS astrrms2, max(extracted_at) AS last_extracted_at
        FROM pairs GROUP BY exposure_id)"""

_SOLUTIONS = f"""{MATCHED_PAIRS},
    moved AS (
        SELECT *, {to_sky("shift_u / 3600", "shift_v / 3600", "ra", "dec")}
        FROM shifts JOIN frames USING (exposure_id)),
    solutions AS (
        SELECT exposure_id,
            CASE WHEN exposure_id NOT IN (SELECT exposure_id FROM frames) THEN 'bad_wcs'
                 WHEN n IS NULL THEN 'no_reference'
                 WHEN moved.n_matched IS NULL THEN 'no_match' ELSE 'ok' END AS status,
            coalesce(n, 0) AS n_reference, coalesce(moved.n_matched, 0) AS n_matched,
            coalesce(ra, -1) AS crval1, coalesce(dec, -1) AS crval2,
            coalesce(astrrms1, -1) AS astrrms1, coalesce(astrrms2, -1) AS astrrms2, shift_u, shift_v
        FROM (SELECT exposure_id FROM exposures)
        LEFT JOIN (SELECT exposure_id, count(*) AS n FROM refs GROUP BY ALL) USING (exposure_id)
        LEFT JOIN moved USING (exposure_id))"""

_ZEROPOINTS = f"""{MATCHED_PAIRS},
    zeropoints AS (
        SELECT exposure_id, count(*) AS n_stars, avg(z) AS zeropoint,
            stddev_samp(z) / sqrt(count(*)) AS zeropoint_error, median(z) AS median_zeropoint
        FROM (SELECT *, phot_g_mean_mag + 2.5 * log10(flux_auto) AS z FROM pairs)
        WHERE is_best AND isfinite(phot_g_mean_flux) AND phot_g_mean_flux > 0 AND isfinite(phot_g_mean_mag)
        GROUP BY exposure_id)"""

CALIBRATED_ROWS = f"""{_ZEROPOINTS},
    calibrated AS MATERIALIZED (
        SELECT detection_id, exposure_id, source_id, band, observed_at,
            {to_sky("(u + shift_u / 3600)", "(v + shift_v / 3600)", "ra", "dec")},
            median_zeropoint - 2.5 * log10(flux_auto) AS mag, 1.0857 * fluxerr_auto / flux_auto AS mag_error, high_sn
        FROM selected JOIN shifts USING (exposure_id) LEFT JOIN zeropoints USING (exposure_id)
        LEFT JOIN (SELECT detection_id, source_id FROM pairs WHERE is_best) USING (detection_id))"""

DETECTION_SKY_POSITIONS = (
    f"{_PROJECTED_DETECTIONS} SELECT detection_id, exposure_id, ra, dec FROM placed"
)

STARS_ON_FRAMES = f"""{_FRAMES}
    SELECT exposure_id, source_id, {_PIXEL} FROM frames JOIN stars ON {_NEAR_FRAME} WHERE {_ON_FRAME}"""

FIELD_GROUPS = f"""{_FRAMES},
    links AS MATERIALIZED (
        SELECT one.exposure_id AS a, other.exposure_id AS b FROM frames one, frames other
        WHERE {distance("one.center_ra", "one.center_dec", "other.center_ra", "other.center_dec")} <= 1)
    SELECT node AS exposure_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size
    FROM {connected_components_sql("(SELECT exposure_id AS node FROM frames)", "links")}"""

DETECTIONS_WITH_STARS = f"""{MATCHED_PAIRS}
    SELECT detection_id, exposure_id, source_id, separation, high_sn, is_best FROM pairs"""

POINTING_PER_EXPOSURE = f"{_SOLUTIONS} SELECT * FROM solutions"

MOST_VOTED_OFFSETS = f"""{MATCHED_PAIRS},
    offsets AS MATERIALIZED (
        SELECT exposure_id, 3600 * (star_u - u) AS du, 3600 * (star_v - v) AS dv
        FROM selected JOIN refs USING (exposure_id) WHERE sqrt(du * du + dv * dv) <= 60),
    tally AS (
        SELECT exposure_id, round(du) + di AS i, round(dv) + dj AS j,
            count(*) AS n_votes, avg(du) AS shift_u, avg(dv) AS shift_v
        FROM offsets, range(-1, 2) AS a(di), range(-1, 2) AS b(dj)
        WHERE abs(du - i) < 1 AND abs(dv - j) < 1 GROUP BY ALL)
    SELECT exposure_id, n_offsets, n_votes, shift_u, shift_v, n_votes >= 5 AS trusted
    FROM tally JOIN (SELECT exposure_id, count(*) AS n_offsets FROM offsets GROUP BY ALL) USING (exposure_id)
    QUALIFY row_number() OVER (PARTITION BY exposure_id ORDER BY n_votes DESC, i * i + j * j, i, j) = 1"""

RESIDUALS_PER_DETECTOR_ZONE = f"""{MATCHED_PAIRS}
    SELECT band, qrunid,
        least(7, greatest(0, floor(8 * (xwin_image - 0.5) / naxis1)))::INT AS zone_x,
        least(7, greatest(0, floor(8 * (ywin_image - 0.5) / naxis2)))::INT AS zone_y,
        count(*) AS n_pairs, avg(du - shift_u) AS mean_u, avg(dv - shift_v) AS mean_v,
        sqrt(avg(pow(du - shift_u, 2) + pow(dv - shift_v, 2))) AS rms
    FROM pairs JOIN shifts USING (exposure_id) WHERE band IS NOT NULL AND qrunid IS NOT NULL GROUP BY ALL"""

ZEROPOINT_PER_EXPOSURE = f"{_ZEROPOINTS} SELECT * FROM zeropoints"

EXTINCTION_PER_BAND = f"""{_ZEROPOINTS},
    points AS MATERIALIZED (
        SELECT band, airmass, median_zeropoint - 2.5 * log10(exptime) AS y
        FROM zeropoints JOIN exposures USING (exposure_id)
        WHERE photflag AND band IS NOT NULL AND isfinite(airmass)
            AND isfinite(exptime) AND exptime > 0 AND n_stars >= 5),
    lines AS (
        SELECT band, regr_intercept(y, airmass) AS zeropoint, -regr_slope(y, airmass) AS extinction
        FROM points GROUP BY band HAVING count(*) >= 3 AND count(DISTINCT airmass) > 1)
    SELECT band, count(*) AS n_exposures, zeropoint, extinction,
        sqrt(avg(pow(y - zeropoint + extinction * airmass, 2))) AS rms
    FROM points JOIN lines USING (band) GROUP BY band, zeropoint, extinction"""

LIGHT_CURVE_SUMMARIES = f"""{CALIBRATED_ROWS},
    points AS (SELECT *, 1 / (pow(mag_error, 2) + 0.0009) AS weight FROM calibrated WHERE mag IS NOT NULL),
    means AS (SELECT source_id, band, sum(weight * mag) / sum(weight) AS mean_mag FROM points GROUP BY ALL)
    SELECT source_id, band, count(*) AS n_epochs, mean_mag, max(mag) - min(mag) AS amplitude,
        sum(weight * pow(mag - mean_mag, 2)) / (count(*) - 1) AS reduced_chi2, reduced_chi2 > 10 AS is_variable
    FROM points JOIN means USING (source_id, band) GROUP BY source_id, band, mean_mag HAVING count(*) >= 3"""

PROPER_MOTION_PER_STAR = f"""{CALIBRATED_ROWS},
    origins AS (SELECT source_id, true AS is_tan, ra AS crval1, dec AS crval2 FROM stars),
    offsets AS (
        SELECT source_id, epoch_us(observed_at) / (365.25 * 86400e6) AS years,
            3600000 * {_STAR_U} AS east, 3600000 * {_STAR_V} AS north
        FROM calibrated JOIN origins USING (source_id) WHERE observed_at IS NOT NULL)
    SELECT source_id, count(*) AS n_epochs, max(years) - min(years) AS span_years,
        regr_slope(east, years) AS pm_east, regr_slope(north, years) AS pm_north
    FROM offsets GROUP BY source_id HAVING n_epochs >= 3 AND span_years >= 1"""

TRANSIENT_CANDIDATES = f"""{CALIBRATED_ROWS},
    witnesses AS MATERIALIZED (
        SELECT NULL AS seen_on, ra, dec FROM stars UNION ALL SELECT exposure_id, ra, dec FROM calibrated),
    explained AS (
        SELECT detection_id FROM calibrated c JOIN witnesses w ON w.dec BETWEEN c.dec - 0.001 AND c.dec + 0.001
        WHERE seen_on IS DISTINCT FROM exposure_id AND 3600 * {distance("c.ra", "c.dec", "w.ra", "w.dec")} <= 2),
    lonely AS MATERIALIZED (SELECT * FROM calibrated ANTI JOIN explained USING (detection_id) WHERE high_sn),
    misses AS (
        SELECT lonely.*, {_PIXEL} FROM lonely JOIN (FROM frames JOIN shifts USING (exposure_id)) other ON {_NEAR_FRAME}
        WHERE other.exposure_id != lonely.exposure_id AND {_ON_FRAME})
    SELECT detection_id, exposure_id, ra, dec, mag, count(*) AS n_missed FROM misses GROUP BY ALL"""

COMPLETENESS_PER_MAGNITUDE = f"""{MATCHED_PAIRS},
    expected AS (
        SELECT exposure_id, source_id, band, phot_g_mean_mag, {_PIXEL}
        FROM frames JOIN shifts USING (exposure_id) JOIN stars ON {_NEAR_FRAME}
        WHERE {_ON_FRAME} AND phot_g_mean_mag BETWEEN -99 AND 99)
    SELECT coalesce(band, 'unknown') AS band, floor(phot_g_mean_mag)::INT AS mag_bin,
        count(*) AS n_expected, count(found) AS n_found, count(found) / count(*) AS completeness
    FROM expected
    LEFT JOIN (SELECT DISTINCT exposure_id, source_id, true AS found FROM pairs) USING (exposure_id, source_id)
    GROUP BY ALL"""

QUALITY_PER_NIGHT = f"""{_SOLUTIONS}
    SELECT make_timestamp(epoch_us(observed_at) - 43200000000)::DATE AS night, coalesce(band, 'unknown') AS band,
        count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'no_match') AS n_no_match,
        count(*) FILTER (status = 'no_reference') AS n_no_reference, count(*) FILTER (status = 'bad_wcs') AS n_bad_wcs,
        sum(n_matched)::BIGINT AS n_matched,
        median(3600 * sqrt(pow(astrrms1, 2) + pow(astrrms2, 2))) FILTER (status = 'ok') AS median_rms,
        max(sqrt(pow(shift_u, 2) + pow(shift_v, 2))) AS max_shift
    FROM solutions JOIN (SELECT exposure_id, band, observed_at FROM exposures) USING (exposure_id)
    WHERE observed_at IS NOT NULL GROUP BY ALL"""

HEAD_FILE_VALUES = r"""
    WITH lines AS (
        SELECT path, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT path, regexp_split_to_array(content, '\r\n|\n|\r') AS pieces FROM head_files)),
    cards AS (
        SELECT path, line_no, regexp_extract(
            line, '^(CRVAL[12]|ASTRRMS[12]) *= *([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?) */ *(World|Astrom)',
            ['keyword', 'number', 'word']) AS card
        FROM lines),
    latest AS (
        SELECT path, card.keyword AS keyword, arg_max(card.number, line_no)::DOUBLE AS number FROM cards
        WHERE card.word = if(card.keyword LIKE 'CRVAL%', 'World', 'Astrom') GROUP BY ALL),
    heads AS (
        SELECT regexp_extract(path, '([^/]*)\.head$', 1) || '.fits' AS image, modified_at,
            count(number) = 4 AS complete,
            max(number) FILTER (keyword = 'CRVAL1') AS ra, max(number) FILTER (keyword = 'CRVAL2') AS dec,
            max(number) FILTER (keyword = 'ASTRRMS1') AS rms1, max(number) FILTER (keyword = 'ASTRRMS2') AS rms2
        FROM head_files LEFT JOIN latest USING (path) WHERE path LIKE '%.head' GROUP BY path, modified_at),
    recorded AS (
        FROM (SELECT *, regexp_extract(path, '[^/]*$') AS image FROM exposures) LEFT JOIN heads USING (image))"""

RECORDED_SOLUTIONS = f"""{HEAD_FILE_VALUES}
    SELECT exposure_id, image, if(complete IS NULL, 'no_file', if(complete, 'ok', 'incomplete')) AS status,
        coalesce(ra, -1) AS crval1, coalesce(dec, -1) AS crval2,
        coalesce(rms1, -1) AS astrrms1, coalesce(rms2, -1) AS astrrms2
    FROM recorded"""
