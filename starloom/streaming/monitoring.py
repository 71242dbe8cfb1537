"""Streaming jobs that monitor incoming exposures and detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.calibration.frames import TOTAL_EXPTIME
from starloom.calibration.matching import HIGH_SNR, MIN_SNR, SNR
from starloom.imaging.segmentation import SATURATED_FLAG
from starloom.plans.lineage import checkpoint, delete_materialised
from starloom.plans.steps import add_columns, replace_columns, aggregate_by
from starloom.streaming.job import StreamJob

VISIT_GAP = "30 minutes"
MAX_PROMPT_DELAY = "INTERVAL 1 HOUR"

# Adaptive execution cannot split a skewed stateful join, so each exposure's detections are salted over this many keys.
JOIN_SALTS = 16


class DetectionRates(StreamJob):
    """Count total, selected, high-SNR and saturated detections per hour of extraction."""

    inputs = ("detections",)
    result_fields = """window_start timestamp, n_detections bigint, n_selected bigint,
                       n_high_sn bigint, n_saturated bigint"""
    result_key = ("window_start",)
    output_mode = "update"

    def stream(self, detections: DataFrame) -> DataFrame:
        windowed = detections.selectExpr(
            "detection_id",
            "timestamp_seconds(unix_seconds(extracted_at) - pmod(unix_seconds(extracted_at), 3600)) AS window_start",
            f"{SNR} AS snr",
            "flags",
        )
        return aggregate_by(
            windowed.dropDuplicates(["detection_id"]),
            ["window_start"],
            n_detections="count(*)",
            n_selected=f"count_if(snr >= {MIN_SNR})",
            n_high_sn=f"count_if(snr >= {HIGH_SNR})",
            n_saturated=f"count_if(flags & {SATURATED_FLAG} != 0)",
        )


class FieldVisits(StreamJob):
    """Sessionise each field's exposures into visits, starting a new visit after a gap of over 30 minutes.

    Each micro-batch's visits are merged with the existing visits of the affected fields, and only changes are
    upserted. A late exposure can merge two visits; the superseded one gets a tombstone row with n_exposures = 0.
    """

    inputs = ("exposures",)
    result_fields = """field_id bigint, first_observed_at timestamp, last_observed_at timestamp,
                       n_exposures bigint, total_exptime double"""
    result_key = ("field_id", "first_observed_at")

    def stream(self, exposures: DataFrame) -> DataFrame:
        return exposures.filter("observed_at IS NOT NULL").select(
            "field_id", "observed_at", "exptime"
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        exposures = self.detach(batch)
        batch_visits = aggregate_by(
            exposures,
            ["field_id", F.session_window("observed_at", VISIT_GAP)],
            first_observed_at="min(observed_at)",
            last_observed_at="max(observed_at)",
            n_exposures="count(*)",
            total_exptime=TOTAL_EXPTIME,
        ).drop("session_window")
        affected_fields = exposures.select("field_id").distinct()
        existing_visits = checkpoint(
            self.results.read(before=batch_id, matching=affected_fields).filter(
                "n_exposures > 0"
            )
        )
        merged_visits = checkpoint(
            _merge_visits(existing_visits.unionByName(batch_visits))
        )
        tombstones = replace_columns(
            existing_visits.join(merged_visits, list(self.result_key), "left_anti"),
            n_exposures="0L",
        )
        upserts = merged_visits.join(
            existing_visits, [*self.result_key, "n_exposures"], "left_anti"
        )
        self.results.write(tombstones.unionByName(upserts), batch_id)
        delete_materialised(existing_visits, merged_visits)

    def result(self) -> DataFrame:
        return self.results.read().filter("n_exposures > 0")


class ExtractionDelays(StreamJob):
    """Count detections extracted within an hour of each exposure, and flag exposures with none as overdue.

    Either side of the join may arrive first. Each micro-batch writes partial aggregates, which `result` combines.
    """

    inputs = ("exposures", "detections")
    result_fields = "exposure_id bigint, observed_at timestamp, n_prompt bigint, first_extracted_at timestamp"

    def stream(self, exposures: DataFrame, detections: DataFrame) -> DataFrame:
        observations = exposures.filter("observed_at IS NOT NULL").select(
            "exposure_id", "observed_at"
        )
        unique_detections = detections.select(
            "detection_id", "exposure_id", "extracted_at"
        ).dropDuplicates(["detection_id"])
        joined = add_columns(
            unique_detections, salt=f"int(pmod(xxhash64(detection_id), {JOIN_SALTS}))"
        ).join(
            add_columns(observations, salt=f"explode(sequence(0, {JOIN_SALTS - 1}))"),
            ["exposure_id", "salt"],
        )
        on_time_detections = joined.filter(
            f"extracted_at >= observed_at AND extracted_at <= observed_at + {MAX_PROMPT_DELAY}"
        )
        return on_time_detections.select(
            *observations.columns, "extracted_at"
        ).unionByName(observations, allowMissingColumns=True)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["exposure_id", "observed_at"]
        partial_aggregates = aggregate_by(
            batch,
            group_keys,
            n_prompt="count(extracted_at)",
            first_extracted_at="min(extracted_at)",
        )
        self.results.write(partial_aggregates, batch_id)

    def result(self) -> DataFrame:
        return aggregate_by(
            self.results.read(),
            ["exposure_id", "observed_at"],
            n_prompt="sum(n_prompt)",
            first_extracted_at="min(first_extracted_at)",
            overdue="sum(n_prompt) = 0",
        )


def _merge_visits(visits: DataFrame) -> DataFrame:
    """Merge visits of the same field that overlap or are at most `VISIT_GAP` apart."""
    window_spec = "PARTITION BY field_id ORDER BY first_observed_at"
    previous_max_end = f"max(last_observed_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = add_columns(
        visits, opens=f"first_observed_at > {previous_max_end} + INTERVAL {VISIT_GAP}"
    )
    return aggregate_by(
        add_columns(flagged, visit_no=f"count_if(opens) OVER ({window_spec})"),
        ["field_id", "visit_no"],
        first_observed_at="min(first_observed_at)",
        last_observed_at="max(last_observed_at)",
        n_exposures="sum(n_exposures)",
        total_exptime="sum(total_exptime)",
    ).drop("visit_no")
