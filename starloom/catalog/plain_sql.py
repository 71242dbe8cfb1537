"""DuckDB SQL reference implementations of the catalogue queries, using direct distance comparisons. Used by the tests."""

from starloom.functions.plain_sql import connected_components_sql, distance, with_hid
from starloom.sources.tables import REFERENCE_COLUMNS

_FLUX = (
    "if(isfinite(phot_g_mean_flux) AND phot_g_mean_flux > 0, phot_g_mean_flux, NULL)"
)
_MAG = "if(isfinite(phot_g_mean_mag), phot_g_mean_mag, NULL)"

REGION_MEMBERS = f"""
    WITH discs AS MATERIALIZED (
        SELECT DISTINCT path, requested_at, center_ra, center_dec, radius + 1 / 60 AS search_radius FROM sky_regions
        WHERE isfinite(center_ra) AND isfinite(radius) AND center_dec BETWEEN -90 AND 90 AND radius >= 0),
    members AS MATERIALIZED (
        SELECT path, stars.*, {distance("center_ra", "center_dec", "ra", "dec")} AS distance
        FROM discs JOIN stars ON dec BETWEEN center_dec - search_radius AND center_dec + search_radius
        WHERE distance < search_radius)"""

CALIBRATION_FORMAT = """
    ra AS x_world, dec AS y_world,
    (ra_error / 3600000)::FLOAT AS erra_world, (dec_error / 3600000)::FLOAT AS errb_world,
    if(phot_g_mean_flux IS NULL OR phot_g_mean_flux <= 0, 99, phot_g_mean_mag)::FLOAT AS mag,
    if(phot_g_mean_flux IS NULL OR phot_g_mean_flux <= 0, 99,
       1.0857 * phot_g_mean_flux_error / phot_g_mean_flux)::FLOAT AS magerr,
    ref_epoch AS obsdate"""

STARS_IN_REGIONS = (
    f"{REGION_MEMBERS} SELECT path, source_id, ra, dec, distance FROM members"
)

STAR_COUNTS_PER_REGION = f"""{REGION_MEMBERS}
    SELECT path,
        CASE WHEN path NOT IN (SELECT path FROM discs) THEN 'invalid'
             WHEN count(source_id) = 0 THEN 'no_reference' ELSE 'ok' END AS status,
        count(source_id) AS n_stars, count({_FLUX}) AS n_measured
    FROM (SELECT DISTINCT path FROM sky_regions) LEFT JOIN members USING (path) GROUP BY path"""

STAR_LISTS_PER_REGION = f"""{REGION_MEMBERS}
    SELECT path, count(*) AS n_stars,
        list(struct_pack(source_id, {", ".join(REFERENCE_COLUMNS)}) ORDER BY source_id) AS stars
    FROM members GROUP BY path"""

BRIGHTEST_STARS_PER_REGION = f"""{REGION_MEMBERS}
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY phot_g_mean_mag, source_id)::INT AS star_rank,
        source_id, phot_g_mean_mag AS mag
    FROM members WHERE {_FLUX} IS NOT NULL AND phot_g_mean_mag BETWEEN -99 AND 99 QUALIFY star_rank <= 20"""

NEAREST_STARS_PER_REGION = f"""{REGION_MEMBERS}
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY distance, source_id)::INT AS star_rank,
        source_id, distance
    FROM (SELECT path, source_id, {distance("center_ra", "center_dec", "ra", "dec")} AS distance FROM discs, stars)
    QUALIFY star_rank <= 5"""

OVERLAPPING_REGIONS = f"""{REGION_MEMBERS},
    shared AS (
        SELECT a.path AS path_a, b.path AS path_b, count(*) AS n
        FROM members a JOIN members b USING (source_id) GROUP BY ALL)
    SELECT a.path AS path_a, b.path AS path_b,
        {distance("a.center_ra", "a.center_dec", "b.center_ra", "b.center_dec")} AS distance, coalesce(n, 0) AS n_shared
    FROM discs a JOIN discs b ON a.path < b.path LEFT JOIN shared ON (a.path, b.path) = (shared.path_a, shared.path_b)
    WHERE distance < a.search_radius + b.search_radius"""

STARS_IN_CALIBRATION_FORMAT = f"""
    SELECT source_id, {CALIBRATION_FORMAT}, coalesce(mag BETWEEN -99 AND 99, false) AS selected FROM stars"""

STAR_DENSITY_PER_CELL = f"""
    SELECT cell_order, hid >> (20 - 2 * cell_order) AS cell, count(*) AS n_stars,
        sum({_FLUX}) AS total_flux, min({_MAG}) AS brightest_mag
    FROM {with_hid("stars")}, (VALUES (4), (7), (10)) AS levels(cell_order) GROUP BY ALL"""

LOAD_PER_RANGE = f"""
    WITH held AS (
        SELECT coalesce(pid, -1) AS pid, hid
        FROM {with_hid("stars")} LEFT JOIN sky_ranges ON hid BETWEEN first_hid AND last_hid)
    SELECT pid, count(hid) AS n_stars, count(DISTINCT hid) AS n_cells, min(hid) AS min_hid, max(hid) AS max_hid
    FROM (SELECT pid FROM sky_ranges UNION SELECT -1) LEFT JOIN held USING (pid) GROUP BY pid"""

_CLOSE_PAIRS = f"""
    WITH pairs AS MATERIALIZED (
        SELECT one.source_id AS a, other.source_id AS b, other.phot_g_mean_flux,
            3600 * {distance("one.ra", "one.dec", "other.ra", "other.dec")} AS separation
        FROM stars one JOIN stars other ON other.dec BETWEEN one.dec - 0.003 AND one.dec + 0.003
        WHERE a != b AND separation <= 10)"""

NEIGHBOURS_PER_STAR = f"""{_CLOSE_PAIRS}
    SELECT source_id, count(b) AS n_neighbours, first(b ORDER BY separation, b) AS nearest_id,
        min(separation) AS separation, coalesce(sum({_FLUX}), 0) AS neighbour_flux
    FROM (SELECT source_id FROM stars) LEFT JOIN pairs ON a = source_id GROUP BY source_id"""

CLOSE_STAR_GROUPS = f"""{_CLOSE_PAIRS}
    SELECT source_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size,
        row_number() OVER (PARTITION BY root ORDER BY {_MAG} NULLS LAST, source_id) = 1 AS is_primary
    FROM {connected_components_sql("(SELECT a AS node FROM pairs)", "(SELECT * FROM pairs WHERE separation <= 2)")}
    JOIN stars ON source_id = node QUALIFY group_size > 1"""
