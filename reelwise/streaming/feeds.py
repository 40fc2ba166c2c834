"""Sources and sinks for rating event files and the movie topic."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.messages import encode_movies
from reelwise.sources.tables import replace_table


def event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files arriving in ``folder`` as rows with the ``rating_files`` schema."""
    files = spark.readStream.text(folder, wholetext=True)
    return files.selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS arrived_at",
        "value AS body",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the ``movie_messages`` schema, plus the Kafka partition of each offset."""
    return records.selectExpr(
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS sent_at",
        "value AS payload",
    )


def read_kafka_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector.

    Offsets are only ordered within a partition, so last-write-wins semantics require a
    single-partition topic.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def publish_to_kafka(movies: DataFrame, servers: str, topic: str) -> None:
    """Publish each movie to a Kafka topic as a message without a key. Requires Spark's Kafka connector."""
    encode_movies(movies).write.format("kafka").options(
        **{"kafka.bootstrap.servers": servers, "topic": topic}
    ).save()


def publish_to_folder(movies: DataFrame, path: str) -> DataFrame:
    """Write movie messages to a folder instead of Kafka and return the payloads with their decoded fields."""
    payloads = replace_table(encode_movies(movies), path).selectExpr(
        "string(value) AS payload"
    )
    parsed = payloads.selectExpr(
        "json_tuple(payload, 'movieId', 'title', 'genres') AS (id, title, genres)",
        "payload",
    )
    return parsed.selectExpr("bigint(id) AS movie_id", "title", "genres", "payload")
