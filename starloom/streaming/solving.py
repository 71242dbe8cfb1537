"""Streaming jobs that process region requests and compute pointing solutions.

Reference stars are read from a stored layout, with partition pruning applied to each search.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.files import solve_images
from starloom.calibration.frames import validate_frames, get_frame_discs
from starloom.calibration.matching import (
    RESIDUAL_SUMMARY,
    SOLUTION_FIELDS,
    project_detections,
    match_stars,
    filter_detections_by_snr,
)
from starloom.calibration.observations import DETECTION_COLUMNS, EXPOSURE_KEY
from starloom.catalog.layout import SkyLayout
from starloom.catalog.regions import VALID_REGION, search_layout
from starloom.functions.numbers import is_finite
from starloom.functions.paths import IMAGE_SUFFIX, has_suffix
from starloom.functions.sphere import ARCSEC_PER_DEGREE
from starloom.plans.lineage import checkpoint, delete_materialised
from starloom.plans.session import settings
from starloom.plans.steps import add_columns, aggregate_by
from starloom.sources.tables import SCHEMAS
from starloom.streaming.job import StreamJob


class ConeCounts(StreamJob):
    """Computes the star count and brightest star once per region request; writes invalid requests to `rejected`."""

    inputs = ("sky_regions",)
    result_fields = (
        "path string, requested_at timestamp, n_stars bigint, brightest_id bigint"
    )

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, layout: SkyLayout
    ) -> None:
        super().__init__(spark, inbox, output)
        self.layout = layout
        self.rejected = self.table("rejected", SCHEMAS["sky_regions"])

    def stream(self, requests: DataFrame) -> DataFrame:
        return requests.dropDuplicates(["path"])

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = self.detach(batch_df)
        self.rejected.write(requests.filter(f"NOT {VALID_REGION}"), batch_id)
        brightest_expr = f"min(struct(phot_g_mean_mag, source_id)) FILTER (WHERE {is_finite('phot_g_mean_mag')})"
        region_stats = aggregate_by(
            search_layout(requests, self.layout),
            ["path"],
            n_stars="count(*)",
            brightest=brightest_expr,
        )
        responses = requests.filter(VALID_REGION).join(region_stats, "path", "left")
        columns = (
            "path",
            "requested_at",
            "coalesce(n_stars, 0) AS n_stars",
            "brightest.source_id AS brightest_id",
        )
        self.results.write(responses.selectExpr(*columns), batch_id)


class ExposureShifts(StreamJob):
    """Incrementally updates each exposure's pointing solution as its detections arrive.

    A stored solution holds a count, means and RMS scatters, which merge exactly with those of new matches. Each
    micro-batch therefore reads and upserts only the affected solutions, and never rereads old detections.

    Exposures and stars must not change during the job's lifetime. Batches that cover most exposures need largely
    the same stars, so they reuse one cached search. Other batches search only their own exposures' footprints.
    """

    inputs = ("detections",)
    result_fields = """exposure_id bigint, n_matched bigint, shift_u double, shift_v double,
                       astrrms1 double, astrrms2 double, last_extracted_at timestamp"""
    result_key = (EXPOSURE_KEY,)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        exposures: DataFrame,
        layout: SkyLayout,
    ) -> None:
        super().__init__(spark, inbox, output)
        self.exposures, self.layout = exposures, layout

    def stream(self, detections: DataFrame) -> DataFrame:
        return (
            filter_detections_by_snr(detections)
            .select(*DETECTION_COLUMNS)
            .dropDuplicates(["detection_id"])
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        detections = self.detach(batch_df)
        exposure_ids = checkpoint(detections.select(EXPOSURE_KEY).distinct())
        if 2 * exposure_ids.count() > self._n_exposures:
            self._upsert(detections, self._all_frames, self._all_stars, batch_id)
        else:
            frames = checkpoint(
                validate_frames(self.exposures.join(exposure_ids, EXPOSURE_KEY))
            )
            self._upsert(detections, frames, self._stars_under(frames), batch_id)
            delete_materialised(frames)
        delete_materialised(exposure_ids)

    def catch_up(self, files_per_batch: int | None = None) -> None:
        # Spark only unloads a stopped query's state stores periodically, so they would accumulate across short runs.
        single_batch = files_per_batch is None
        with settings(
            self.spark,
            (
                {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
                if single_batch
                else {}
            ),
        ):
            super().catch_up(files_per_batch)

    @cached_property
    def _n_exposures(self) -> int:
        return self.exposures.count()

    @cached_property
    def _all_frames(self) -> DataFrame:
        return checkpoint(validate_frames(self.exposures))

    @cached_property
    def _all_stars(self) -> DataFrame:
        return checkpoint(self._stars_under(self._all_frames))

    def _stars_under(self, frames: DataFrame) -> DataFrame:
        nearby_stars = self.layout.search(
            get_frame_discs(frames, EXPOSURE_KEY)
        ).nearby()
        return nearby_stars.select(
            "source_id", "ra", "dec", "phot_g_mean_flux", "phot_g_mean_mag"
        )

    def _upsert(
        self, detections: DataFrame, frames: DataFrame, stars: DataFrame, batch_id: int
    ) -> None:
        matches = match_stars(
            project_detections(detections, frames, EXPOSURE_KEY), stars, EXPOSURE_KEY
        )
        batch_solutions = checkpoint(
            aggregate_by(
                matches,
                [EXPOSURE_KEY],
                **RESIDUAL_SUMMARY,
                last_extracted_at="max(extracted_at)",
            )
        )
        partial_solutions = batch_solutions.unionByName(
            self.results.read(before=batch_id, matching=batch_solutions)
        )
        self.results.write(_merge_partial_solutions(partial_solutions), batch_id)
        delete_materialised(batch_solutions)


class ImageCalibration(StreamJob):
    """Calibrates each image in the micro-batch it arrives in; writes invalid files to `rejected` with a reason."""

    inputs = ("image_files",)
    result_fields = f"image string, modified_at timestamp, {SOLUTION_FIELDS}"
    result_key = ("image",)

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, layout: SkyLayout
    ) -> None:
        super().__init__(spark, inbox, output)
        self.layout = layout
        self.rejected = self.table("rejected", "image string, reason string")

    def stream(self, files: DataFrame) -> DataFrame:
        return files.filter(has_suffix(IMAGE_SUFFIX))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        solutions = checkpoint(solve_images(batch_df, self.layout))
        invalid_images = solutions.filter(
            "status NOT IN ('ok', 'no_match', 'no_reference')"
        )
        self.rejected.write(
            invalid_images.selectExpr("image", "status AS reason"), batch_id
        )
        self.results.write(solutions, batch_id)
        delete_materialised(solutions)


def _merge_partial_solutions(partial_solutions: DataFrame) -> DataFrame:
    """Merge each exposure's partial solutions, combining their within-group and between-group variance."""

    def weighted_mean(expr: str, window: str = "") -> str:
        return f"sum(n_matched * ({expr})) {window} / sum(n_matched) {window}"

    exposure_window = f"OVER (PARTITION BY {EXPOSURE_KEY})"
    deviations = {
        f"gap_{axis}": f"(shift_{axis} - {weighted_mean(f'shift_{axis}', exposure_window)}) / {ARCSEC_PER_DEGREE}"
        for axis in "uv"
    }
    return aggregate_by(
        add_columns(partial_solutions, **deviations),
        [EXPOSURE_KEY],
        n_matched="sum(n_matched)",
        shift_u=weighted_mean("shift_u"),
        shift_v=weighted_mean("shift_v"),
        astrrms1=f"sqrt({weighted_mean('astrrms1 * astrrms1 + gap_u * gap_u')})",
        astrrms2=f"sqrt({weighted_mean('astrrms2 * astrrms2 + gap_v * gap_v')})",
        last_extracted_at="max(last_extracted_at)",
    )
