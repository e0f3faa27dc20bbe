"""Plot embedding jobs for content profiles: text preparation, encoding, validation and PCA."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import embeddings
from reelrank.operators.encoding import SentenceModel, build_movie_texts
from reelrank.operators.pca import PrincipalComponents
from reelrank.operators.skew import repartition_small_scan, union_all
from reelrank.plans.common import ESSENTIAL_METADATA, resolve_output_dir
from reelrank.session import run_concurrently
from reelrank.settings import EMBEDDING_WIDTH, ENCODER_WIDTH
from reelrank.sources.csv_files import write_csv
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import constant_table, read_table, table_path, write_table

log = logging.getLogger(__name__)


def _load_encoder_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid encoder vectors, and the invalid ones with their ``fault`` column."""
    vectors = read_table(spark, data_dir, "encoder_vectors")
    flagged = embeddings.with_faults(vectors, ENCODER_WIDTH)
    return flagged.where(F.isnull("fault")).drop("fault"), flagged.dropna(
        subset="fault"
    )


def embedding_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentence model's input text for each movie from its plot and lead actors."""
    enriched = read_table(
        spark, data_dir, "enriched_movies", required=ESSENTIAL_METADATA
    )
    return build_movie_texts(repartition_small_scan(enriched))


def encode_overviews(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    width: int = ENCODER_WIDTH,
) -> DataFrame:
    """Encode each movie's plot and lead actors as a unit vector with a pretrained sentence model.

    ``model_dir`` must contain ``model.onnx`` and ``tokenizer.json``. The result is written to the
    ``encoder_vectors`` table; the job fails unless every movie has ``width`` finite values.
    """
    vectors = SentenceModel(model_dir).encode(embedding_texts(spark, data_dir))
    target_dir = resolve_output_dir(spark, output_dir, "encoding")
    saved_vectors = write_table(vectors, table_path(target_dir, "encoder_vectors"))
    log.info("encoded %d movies", embeddings.require_quality(saved_vectors, width))
    return saved_vectors


def embedding_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw and reduced embeddings for shape, finite values and one vector per movie."""
    reduced = embeddings.from_wide(read_table(spark, data_dir, "overview_embeddings"))
    tables = {
        "encoder_vectors": (
            read_table(spark, data_dir, "encoder_vectors"),
            ENCODER_WIDTH,
        ),
        "overview_embeddings": (reduced, EMBEDDING_WIDTH),
    }
    return union_all(
        embeddings.quality_report(vectors, width).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (vectors, width) in tables.items()
    )


def reduce_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Project encoder vectors onto their top principal components and L2-normalize them.

    The result is validated and then exported as a wide CSV. Invalid input rows are excluded from
    both fitting and projection, and written to ``encoder_vectors_rejected`` in the same directory.
    """
    target_dir = resolve_output_dir(spark, output_dir, "reduction")
    valid, invalid = _load_encoder_vectors(spark, data_dir)
    pca, rejected_count = run_concurrently(
        spark,
        [
            lambda: PrincipalComponents.fit(valid, "embedding", ENCODER_WIDTH, width),
            lambda: write_table(
                invalid, table_path(target_dir, "encoder_vectors_rejected")
            ).count(),
        ],
    )
    reduced = materialize(
        valid.withColumn("embedding", pca.project("embedding")), "reduced"
    )
    row_count = embeddings.require_quality(reduced, width)
    write_csv(
        embeddings.to_wide(reduced, width), f"{target_dir}/overview_embeddings.csv"
    )
    log.info(
        "reduced %d vectors and set %d aside; the components explain %.3f of the variance",
        row_count,
        rejected_count,
        pca.variance_shares.sum(),
    )
    return reduced


def embedding_explained_variance(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Report the explained variance ratio of each retained component, to help choose the width."""
    valid, _ = _load_encoder_vectors(spark, data_dir)
    ratios = PrincipalComponents.fit(
        valid, "embedding", ENCODER_WIDTH, width
    ).variance_shares
    return constant_table(
        spark,
        zip(range(1, width + 1), ratios, ratios.cumsum()),
        "component int, variance_share double, cumulative_share double",
    )
