"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.schemas import require_columns
from reelrank.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table with all its columns; raise ``ValueError`` if a required one is missing."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    require_columns(df.columns, REQUIRED_COLUMNS[table_name], path)
    return df
