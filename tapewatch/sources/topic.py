"""The quote topic, backed by Kafka or by a directory of stored messages.

Both backends produce ``schemas.MESSAGE_SCHEMA`` rows, so jobs can use them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.sources.files import SharedPath
from tapewatch.sources.tables import (
    read_if_present,
    overwrite_table,
    repartition_stream_if_needed,
    stream_files,
    table_path,
)

StartingOffset = Literal["earliest", "latest"]

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16
_TASK_BITS = 20


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.

    ``options`` are passed through to the connector, for example ``{"kafka.security.protocol": "SASL_SSL"}``. They may
    contain secrets, so they are excluded from the repr.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffset = "earliest"
    ) -> DataFrame:
        """Stream the messages. ``start`` applies only to the first run; restarts resume from checkpointed offsets."""
        options = self._connection | {"subscribe": self.name, "startingOffsets": start}
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the string column ``message`` as unkeyed UTF-8 messages."""
        values = messages.select(F.encode("message", "UTF-8").alias("value"))
        values.write.format("kafka").options(
            **self._connection | {"topic": self.name}
        ).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one publisher at a time, and each publish appends new files."""

    path: str
    files_per_batch: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Create the directory so that a subscriber can start before the first message is published."""
        SharedPath(spark, self.path).make_folder()

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffset = "earliest"
    ) -> DataFrame:
        """Stream the messages. ``latest`` skips the files that already exist on the first run."""
        stream = stream_files(
            spark, self.path, schemas.MESSAGE_SCHEMA, self.files_per_batch
        )
        if skipped_hashes := self._passed_over(spark, checkpoint, start):
            stream = stream.filter(
                f"xxhash64(_metadata.file_path) NOT IN ({', '.join(map(str, skipped_hashes))})"
            )
        return repartition_stream_if_needed(stream, self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append the string column ``message`` as unkeyed UTF-8 messages.

        Each message gets the current timestamp as its arrival time and an ID greater than all existing IDs.
        """
        row_in_task = F.monotonically_increasing_id() % 2**33
        id_offset = F.shiftleft(row_in_task, _TASK_BITS) + F.spark_partition_id() + 1
        messages.select(
            (self._newest_id(messages.sparkSession) + id_offset).alias("message_id"),
            F.current_timestamp().alias("arrived_at"),
            F.encode("message", "UTF-8").alias("value"),
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_if_present(spark, self.path, schemas.MESSAGE_SCHEMA)

    def _newest_id(self, spark: SparkSession) -> int:
        """Return the maximum message ID, or 0. A persisted high-water mark lets the scan skip older files."""
        max_id_file = SharedPath(spark, f"{self.path}/_newest_id")
        cached_id = int(max_id_file.read_text() or 0)
        max_id = (
            self.read(spark)
            .filter(F.col("message_id") > cached_id)
            .agg(F.max("message_id"))
            .first()[0]
            or cached_id
        )
        max_id_file.write_text(str(max_id))
        return max_id

    def _passed_over(
        self, spark: SparkSession, checkpoint: str, start: StartingOffset
    ) -> list[int]:
        """Return path hashes of the files skipped by a ``latest`` start. The paths are stored with the checkpoint."""
        manifest_path = f"{checkpoint}/passed_over"
        if (
            start == "latest"
            and not SharedPath(spark, f"{checkpoint}/metadata").exists()
        ):
            existing_files = (
                spark.read.schema(schemas.MESSAGE_SCHEMA)
                .parquet(self.path)
                .select("_metadata.file_path")
            )
            overwrite_table(existing_files.distinct(), manifest_path)
        if not SharedPath(spark, manifest_path).exists():
            return []
        skipped_files = spark.read.schema("file_path STRING").parquet(manifest_path)
        return [
            path_hash
            for (path_hash,) in skipped_files.select(F.xxhash64("file_path")).collect()
        ]


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, kafka_options: Mapping[str, str] | None = None) -> Topic:
    """Open ``kafka://host:port[,host:port]/topic`` as a Kafka topic, and any other address as a message directory."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(servers, name, kafka_options or {})


def stored_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the standard ``quote_messages`` table."""
    return FolderTopic(table_path(data_dir, "quote_messages"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The ID combines offset and partition, so it is unique within the topic and increases within each partition.
    """
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )
