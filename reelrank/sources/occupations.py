"""Lookup table for the occupation codes in the user file."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.tables import constant_table

# Occupation names, indexed by the user file's occupation code (0 to 20).
OCCUPATION_NAMES = (
    "other",
    "academic/educator",
    "artist",
    "clerical/admin",
    "college/grad student",
    "customer service",
    "doctor/health care",
    "executive/managerial",
    "farmer",
    "homemaker",
    "K-12 student",
    "lawyer",
    "programmer",
    "retired",
    "sales/marketing",
    "scientist",
    "self-employed",
    "technician/engineer",
    "tradesman/craftsman",
    "unemployed",
    "writer",
)


def build_default_occupations(spark: SparkSession) -> DataFrame:
    """Build the default ``occupations`` table for user files that come without one."""
    return constant_table(spark, enumerate(OCCUPATION_NAMES), SCHEMAS["occupations"])
