"""DuckDB reference SQL that computes the streaming jobs' final results from the full tables. Used by the tests."""

from starloom.calibration.plain_sql import MATCHED_PAIRS, SELECTED_DETECTIONS
from starloom.catalog.plain_sql import REGION_MEMBERS

CONE_COUNTS_PER_REQUEST = f"""{REGION_MEMBERS}
    SELECT path, requested_at, count(source_id) AS n_stars,
        first(source_id ORDER BY phot_g_mean_mag, source_id) FILTER (isfinite(phot_g_mean_mag)) AS brightest_id
    FROM discs LEFT JOIN members USING (path) GROUP BY ALL"""

SHIFT_PER_EXPOSURE = f"{MATCHED_PAIRS} SELECT * FROM shifts"

DETECTIONS_PER_HOUR = f"""
    SELECT to_timestamp(floor(epoch(extracted_at) / 3600) * 3600) AS window_start, count(*) AS n_detections,
        count(snr) AS n_selected, count(*) FILTER (high_sn) AS n_high_sn, count(*) FILTER (flags & 4 = 4) AS n_saturated
    FROM (SELECT DISTINCT * FROM detections) LEFT JOIN ({SELECTED_DETECTIONS}) USING (detection_id) GROUP BY ALL"""

VISITS_PER_FIELD = """
    WITH gaps AS (
        SELECT *,
            epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER (PARTITION BY field_id ORDER BY observed_at) AS gap
        FROM exposures WHERE observed_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY field_id ORDER BY observed_at) AS visit
        FROM gaps)
    SELECT field_id, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
        count(*) AS n_exposures,
        coalesce(sum(exptime) FILTER (isfinite(exptime) AND exptime > 0), 0) AS total_exptime
    FROM numbered GROUP BY field_id, visit"""

PROMPT_DETECTIONS_PER_EXPOSURE = """
    SELECT e.exposure_id, observed_at, count(DISTINCT detection_id) AS n_prompt,
        min(extracted_at) AS first_extracted_at, n_prompt = 0 AS overdue
    FROM exposures e LEFT JOIN detections d
        ON d.exposure_id = e.exposure_id AND epoch_us(extracted_at) - epoch_us(observed_at) BETWEEN 0 AND 3600000000
    WHERE observed_at IS NOT NULL GROUP BY e.exposure_id, observed_at"""
