"""Queries whose result plain SQL can state, compared with that SQL."""

import pytest

from starloom.calibration import plain_sql as calibration_sql
from starloom.calibration import queries as calibration
from starloom.catalog import plain_sql as catalog_sql
from starloom.catalog import queries as catalog
from starloom.jobs import plain_sql as jobs_sql
from starloom.jobs import queries as jobs
from starloom.sources import plain_sql as sources_sql
from starloom.sources import queries as sources
from starloom.streaming import plain_sql as streaming_sql
from starloom.streaming import queries as streaming
from tests.support.compare import assert_same_rows, run_duckdb_query

CASES = [
    (catalog.cone_search, catalog_sql.STARS_IN_REGIONS, "path source_id"),
    (catalog.cone_match_counts, catalog_sql.STAR_COUNTS_PER_REGION, "path"),
    (catalog.collect_reference, catalog_sql.STAR_LISTS_PER_REGION, "path"),
    (
        catalog.brightest_region_stars,
        catalog_sql.BRIGHTEST_STARS_PER_REGION,
        "path star_rank",
    ),
    (catalog.nearest_stars, catalog_sql.NEAREST_STARS_PER_REGION, "path star_rank"),
    (catalog.region_overlaps, catalog_sql.OVERLAPPING_REGIONS, "path_a path_b"),
    (catalog.reference_objects, catalog_sql.STARS_IN_CALIBRATION_FORMAT, "source_id"),
    (catalog.sky_density_map, catalog_sql.STAR_DENSITY_PER_CELL, "cell_order cell"),
    (catalog.audit_sky_ranges, catalog_sql.LOAD_PER_RANGE, "pid"),
    (catalog.star_neighbours, catalog_sql.NEIGHBOURS_PER_STAR, "source_id"),
    (catalog.close_star_groups, catalog_sql.CLOSE_STAR_GROUPS, "source_id"),
    (
        calibration.footprint_stars,
        calibration_sql.STARS_ON_FRAMES,
        "exposure_id source_id",
    ),
    (calibration.field_groups, calibration_sql.FIELD_GROUPS, "exposure_id"),
    (
        calibration.read_solution_heads,
        calibration_sql.RECORDED_SOLUTIONS,
        "exposure_id",
    ),
    (
        calibration.detection_sky_positions,
        calibration_sql.DETECTION_SKY_POSITIONS,
        "detection_id",
    ),
    (
        calibration.select_detections,
        calibration_sql.SELECTED_DETECTIONS,
        "detection_id",
    ),
    (calibration.crossmatch, calibration_sql.DETECTIONS_WITH_STARS, "detection_id"),
    (
        calibration.calibrate_exposures,
        calibration_sql.POINTING_PER_EXPOSURE,
        "exposure_id",
    ),
    (calibration.recover_pointing, calibration_sql.MOST_VOTED_OFFSETS, "exposure_id"),
    (
        calibration.residual_map,
        calibration_sql.RESIDUALS_PER_DETECTOR_ZONE,
        "band qrunid zone_x zone_y",
    ),
    (
        calibration.photometric_zeropoints,
        calibration_sql.ZEROPOINT_PER_EXPOSURE,
        "exposure_id",
    ),
    (calibration.fit_extinction, calibration_sql.EXTINCTION_PER_BAND, "band"),
    (
        calibration.variable_stars,
        calibration_sql.LIGHT_CURVE_SUMMARIES,
        "source_id band",
    ),
    (calibration.proper_motions, calibration_sql.PROPER_MOTION_PER_STAR, "source_id"),
    (
        calibration.transient_candidates,
        calibration_sql.TRANSIENT_CANDIDATES,
        "detection_id",
    ),
    (
        calibration.detection_completeness,
        calibration_sql.COMPLETENESS_PER_MAGNITUDE,
        "band mag_bin",
    ),
    (calibration.nightly_quality, calibration_sql.QUALITY_PER_NIGHT, "night band"),
    (sources.read_star_lists, sources_sql.VALID_STAR_LINES, "path line_no"),
    (jobs.read_ascii_catalogs, jobs_sql.VALID_DETECTION_LINES, "path line_no"),
    (jobs.convert_reference_csv, jobs_sql.CONVERTED_STAR_LISTS, "path row_no"),
    (jobs.write_reference_ldac, jobs_sql.REFERENCE_ROWS_PER_REGION, "path row_no"),
    (jobs.resume_calibration, calibration_sql.POINTING_PER_EXPOSURE, "exposure_id"),
    (jobs.apply_solutions, jobs_sql.REGISTER_WITH_SOLUTIONS, "exposure_id"),
    (jobs.calibrated_catalog, jobs_sql.CALIBRATED_DETECTIONS, "detection_id"),
    (jobs.merge_detections, jobs_sql.MERGED_OBJECTS, "object_id"),
    (streaming.stream_cone_counts, streaming_sql.CONE_COUNTS_PER_REQUEST, "path"),
    (streaming.stream_exposure_shifts, streaming_sql.SHIFT_PER_EXPOSURE, "exposure_id"),
    (
        streaming.stream_detection_rates,
        streaming_sql.DETECTIONS_PER_HOUR,
        "window_start",
    ),
    (
        streaming.stream_field_visits,
        streaming_sql.VISITS_PER_FIELD,
        "field_id first_observed_at",
    ),
    (
        streaming.stream_extraction_delays,
        streaming_sql.PROMPT_DETECTIONS_PER_EXPOSURE,
        "exposure_id",
    ),
]

# Motions are in milliarcseconds per year, where the last bit of a right ascension is already 2e-7.
TOLERANCES = {calibration.proper_motions: 1e-5}


@pytest.mark.parametrize(
    ("query", "sql", "key"),
    [
        pytest.param(*case, id=case[0].__name__, marks=pytest.mark.runs(query=case[0]))
        for case in CASES
    ],
)
def test_query_equals_plain_sql(result, data_dir, query, sql, key):
    assert_same_rows(
        result, run_duckdb_query(data_dir, sql), key, TOLERANCES.get(query, 1e-8)
    )
