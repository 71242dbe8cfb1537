"""Exposures, detections and the star catalogue, plus the derived views shared by calibration steps."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.frames import (
    validate_frames,
    get_frame_discs,
    filter_usable_frames,
)
from starloom.calibration.matching import (
    SOLUTION_COLUMNS,
    project_detections,
    match_stars,
    solve_pointing,
    filter_detections_by_snr,
    with_star_plane,
)
from starloom.catalog.layout import Catalog, get_candidate_stars
from starloom.operators.cones import count_points_in_cones, cone_join
from starloom.plans.steps import Sql, add_columns, first_row_per_group
from starloom.sources.tables import read_tables

EXPOSURE_KEY = "exposure_id"
DETECTION_COLUMNS = (
    "detection_id",
    EXPOSURE_KEY,
    "xwin_image",
    "ywin_image",
    "flux_auto",
    "fluxerr_auto",
    "extracted_at",
)
BEST_MATCH_ORDER = "separation, detection_id"


@dataclass(frozen=True)
class Observations:
    """Calibration inputs and their derived views. All views are lazy query plans; none caches data."""

    exposures: DataFrame
    detections: DataFrame
    catalog: Catalog

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Observations":
        """Read the exposures, detections and stars tables from `data_dir`."""
        return cls(*read_tables(spark, data_dir, "exposures", "detections", "stars"))

    def of_exposures(self, condition: Sql) -> "Observations":
        """Return a copy with the exposures filtered by `condition`."""
        return replace(self, exposures=self.exposures.filter(condition))

    @cached_property
    def frames(self) -> DataFrame:
        """Every exposure with its sky disc and validation error (`fault`), if any."""
        return validate_frames(self.exposures)

    @cached_property
    def stars(self) -> DataFrame:
        """Catalogue stars. A stored layout is pruned to the partitions that overlap the exposures."""
        return get_candidate_stars(
            get_frame_discs(self.frames, EXPOSURE_KEY), self.catalog
        )

    @cached_property
    def selected(self) -> DataFrame:
        """Detections that pass the SNR filter and have a valid sky position. May contain duplicates."""
        return project_detections(
            filter_detections_by_snr(self.detections.select(*DETECTION_COLUMNS)),
            self.frames,
            EXPOSURE_KEY,
        )

    @cached_property
    def references(self) -> DataFrame:
        """Each usable exposure's reference stars, with their plane coordinates (star_u, star_v)."""
        return with_star_plane(
            cone_join(filter_usable_frames(self.frames), self.stars), "ra", "dec"
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Selected detections that match a star, deduplicated."""
        return match_stars(self.selected, self.stars, EXPOSURE_KEY)

    @cached_property
    def best_pairs(self) -> DataFrame:
        """The closest match for each exposure and star."""
        return first_row_per_group(
            self.pairs, [EXPOSURE_KEY, "source_id"], BEST_MATCH_ORDER
        )

    @cached_property
    def matched(self) -> DataFrame:
        """All selected detections, deduplicated and left-joined to their matching star."""
        return match_stars(self.selected, self.stars, EXPOSURE_KEY, keep_unmatched=True)

    @cached_property
    def identified(self) -> DataFrame:
        """The `matched` view with the is_best flag added."""
        return flag_best_matches(self.matched)

    @cached_property
    def solved_frames(self) -> DataFrame:
        """Every frame with its pointing solution or failure status."""
        reference_counts = count_points_in_cones(
            get_frame_discs(self.frames, EXPOSURE_KEY), self.stars, EXPOSURE_KEY
        )
        return solve_pointing(
            self.frames, self.selected, self.stars, reference_counts, EXPOSURE_KEY
        )

    @cached_property
    def solutions(self) -> DataFrame:
        """The solution columns of `solved_frames`, keyed by exposure_id."""
        return self.solved_frames.select(EXPOSURE_KEY, *SOLUTION_COLUMNS)


def flag_best_matches(matched: DataFrame) -> DataFrame:
    """Add is_best, which is true for the closest detection to each star within an exposure."""
    # Give each unmatched detection its own window partition to avoid skew on a null source_id.
    window_spec = f"PARTITION BY {EXPOSURE_KEY}, source_id, if(source_id IS NULL, detection_id, NULL) ORDER BY {BEST_MATCH_ORDER}"
    return add_columns(
        matched,
        is_best=f"source_id IS NOT NULL AND row_number() OVER ({window_spec}) = 1",
    )
