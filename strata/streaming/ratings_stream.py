"""Running rating distribution over a stream of rating rows.

Rating rows arrive as files; films are a static table. Repeated rows are
removed by streaming de-duplication (its state remembers every row seen, so
a copy is dropped however late it comes), rows of unknown films are removed
by a stream-static semi join, and the per-value counts are kept in streaming
aggregation state. Each micro-batch replaces the result table with the
current counts; progress and state live in the checkpoint folder, so a
stopped job resumes where it left off without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.io import table_path
from strata.sources.schemas import FILM_RATINGS
from strata.sources.tables import load
from strata.streaming.sources import file_stream, state_paths


def start_rating_distribution(spark: SparkSession, ratings_path: str, films: DataFrame, checkpoint: str,
                              result_path: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Start the streaming job; returns the StreamingQuery."""
    rows = file_stream(spark, ratings_path, FILM_RATINGS, max_files_per_trigger)
    known = films.select("film_id").distinct()
    counts = (rows.where(F.col("rating").isNotNull())
                  .join(known, "film_id", "left_semi")
                  .dropDuplicates(["user_id", "film_id", "rating", "rated_at"])
                  .groupBy("rating").agg(F.count("*").alias("rating_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole, small result table each time.
        batch.write.mode("overwrite").parquet(result_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def rating_distribution_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream over all rating files available now and return the result table."""
    source = table_path(base, "film_ratings")
    checkpoint, result = state_paths(spark, "rating_distribution", source)
    query = start_rating_distribution(spark, source, load(spark, base, "films", "film_id"), checkpoint, result)
    query.awaitTermination()
    return spark.read.schema("rating double, rating_count bigint").parquet(result)
