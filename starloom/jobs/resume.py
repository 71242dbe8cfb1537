"""Calibrate a large exposure register in resumable batches, so that a failure loses at most one batch of work."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.matching import SOLUTION_FIELDS
from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.catalog.layout import open_catalog
from starloom.functions.numbers import is_finite
from starloom.sinks.batches import BatchTable
from starloom.sources.tables import read_tables, table_path

N_BATCHES = 3


@dataclass(frozen=True)
class BatchedCalibration:
    """Resumable calibration job that keeps all state in the `results` and `finished` tables under `output_folder`."""

    observations: Observations
    output_folder: str
    n_batches: int = N_BATCHES

    def run(self) -> DataFrame:
        """Process every batch that is not marked as finished, and return the results table."""
        for batch_id in self.pending():
            self.store(batch_id)
            self.mark_finished(batch_id)
        return self._results.read()

    def pending(self) -> list[int]:
        """Return the IDs of unfinished batches. Collects one row per finished batch to the driver."""
        finished_rows = self._finished.read().collect()
        if any(row.n_batches != self.n_batches for row in finished_rows):
            raise ValueError(
                f"{self.output_folder} was begun with {finished_rows[0].n_batches} batches."
            )
        return sorted(set(range(self.n_batches)) - {row.batch for row in finished_rows})

    def store(self, batch_id: int) -> None:
        """Calibrate one batch and upsert its rows into the results by exposure_id. This is idempotent.

        Each batch covers one sector of right ascension, so it needs only that part of a partitioned layout.
        """
        sector_expr = f"if({is_finite('crval1')}, floor(pmod(crval1, 360) / 360 * {self.n_batches}) % {self.n_batches}, 0)"
        self._results.write(
            self.observations.of_exposures(f"{sector_expr} = {batch_id}").solutions,
            batch_id,
        )

    def mark_finished(self, batch_id: int) -> None:
        """Record that a batch's results have been written."""
        self._finished.write(
            self._spark.sql(
                f"SELECT {batch_id} AS batch, {self.n_batches} AS n_batches"
            ),
            batch_id,
        )

    @property
    def _spark(self) -> SparkSession:
        return self.observations.exposures.sparkSession

    @property
    def _results(self) -> BatchTable:
        return BatchTable(
            self._spark,
            f"{self.output_folder}/results",
            f"{EXPOSURE_KEY} bigint, {SOLUTION_FIELDS}",
            [EXPOSURE_KEY],
        )

    @property
    def _finished(self) -> BatchTable:
        return BatchTable(
            self._spark, f"{self.output_folder}/finished", "batch int, n_batches int"
        )


def calibrate_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    n_batches: int = N_BATCHES,
    layout_path: str | None = None,
    bounds_path: str | None = None,
) -> DataFrame:
    """Calibrate all exposures in `data_dir` in batches, resuming any interrupted run.

    Stars are read from `data_dir`, or from a partitioned layout if `layout_path` and `bounds_path` are set.
    """
    catalog = open_catalog(
        spark, layout_path or table_path(data_dir, "stars"), bounds_path
    )
    observations = Observations(
        *read_tables(spark, data_dir, "exposures", "detections"), catalog
    )
    return BatchedCalibration(observations, output_folder, n_batches).run()
