"""Jobs that export tables as CSV for other tools and read them back to verify the round trip."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.catalogue import split_list
from reelrank.operators.embeddings import nullify_invalid_embeddings, from_wide
from reelrank.operators.skew import repartition_small_scan
from reelrank.plans.common import ESSENTIAL_METADATA, resolve_output_dir
from reelrank.sources.csv_files import read_csv, write_csv
from reelrank.sources.tables import read_table


def embeddings_csv_exchange(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the plot embeddings as a wide CSV and read it back as one vector per movie.

    Embeddings that contain a null, NaN or infinite value are returned as null.
    """
    wide_df = read_table(spark, data_dir, "overview_embeddings")
    path = (
        f"{resolve_output_dir(spark, output_dir, 'exchange')}/overview_embeddings.csv"
    )
    write_csv(repartition_small_scan(wide_df), path)
    return nullify_invalid_embeddings(
        from_wide(read_csv(spark, path, wide_df.schema, required=wide_df.columns))
    )


def enriched_csv_exchange(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the movie metadata as quoted CSV and read it back with actors as an array.

    Commas, quotes, backslashes, line breaks and leading or trailing whitespace are preserved.
    """
    enriched_df = read_table(
        spark, data_dir, "enriched_movies", required=ESSENTIAL_METADATA
    )
    path = f"{resolve_output_dir(spark, output_dir, 'exchange')}/enriched_movies.csv"
    write_csv(enriched_df, path)
    reloaded_df = read_csv(spark, path, enriched_df.schema, required=ESSENTIAL_METADATA)
    return reloaded_df.select(
        "movie_id", "title", "overview", split_list("actors").alias("actors")
    )
