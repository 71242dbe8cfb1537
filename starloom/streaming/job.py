"""Base class for streaming jobs: reading input streams, starting and restarting, and replaying stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.lineage import checkpoint
from starloom.plans.session import settings, get_parallelism
from starloom.sinks.batches import BatchTable
from starloom.sources.tables import SCHEMAS, read_table

N_MICRO_BATCHES = 3

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STREAM_SETTINGS = {
    # Deduplicating late rows requires state for every key ever seen, which must be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format a join uses one state store per partition instead of the default four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Also merge sessions before the shuffle, so that a hot key does not send all its rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from `inbox`/<table> and update tables under `output`.

    Offsets and state are stored in `output`/checkpoint, and each micro-batch writes only its own partitions,
    so a job can be stopped at any point and restarted without losing or duplicating rows. No watermarks
    are used: late data is never dropped.
    """

    inputs: Sequence[str]
    result_fields: str
    result_key: Sequence[str] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, output: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.output = output
        self.results = self.table("results", self.result_fields, self.result_key)

    @abstractmethod
    def stream(self, *input_streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one input stream per table in `inputs`."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the stream's output."""
        self.results.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the result as of the last written micro-batch."""
        return self.results.read()

    def start(
        self, files_per_batch: int | None = None, **trigger: bool | str
    ) -> StreamingQuery:
        """Start or restart the job. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        input_streams = [
            reader.schema(SCHEMAS[name]).parquet(f"{self.inbox}/{name}")
            for name in self.inputs
        ]
        writer = (
            self.stream(*input_streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.handle)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # The state partition count is fixed on first start and each partition writes files per batch, so use one per core.
        with settings(
            self.spark,
            STREAM_SETTINGS
            | {"spark.sql.shuffle.partitions": str(get_parallelism(self.spark))},
        ):
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(files_per_batch, availableNow=True).awaitTermination()

    def replay(self, data_dir: str, n_deliveries: int = N_MICRO_BATCHES) -> DataFrame:
        """Replay stored tables in `n_deliveries` hash buckets, running the job after each is appended to the inbox."""
        for bucket in range(n_deliveries):
            bucket_filter = f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {n_deliveries}) = {bucket}"
            for name in self.inputs:
                read_table(self.spark, data_dir, name).filter(
                    bucket_filter
                ).write.parquet(f"{self.inbox}/{name}", mode="append")
            self.catch_up()
        return self.result()

    def table(self, name: str, fields: str, key: Sequence[str] = ()) -> BatchTable:
        """Return the job's output table with the given name."""
        return BatchTable(self.spark, f"{self.output}/{name}", fields, key)

    def detach(self, batch: DataFrame) -> DataFrame:
        """Materialise a micro-batch and rebind it to the job's own session, where adaptive execution is enabled."""
        return (
            self.spark.createDataFrame([], batch.schema)
            .limit(0)
            .union(checkpoint(batch))
        )
