"""DuckDB reference queries for the CSV round-trip jobs."""

from reelrank.plans.common_sql import PLOT_VECTORS

RELOADED_EMBEDDINGS = f"""
WITH {PLOT_VECTORS}
SELECT movie_id, CASE WHEN usable THEN embedding END AS embedding FROM plot_vectors
"""

RELOADED_METADATA = """
SELECT movie_id, nullif(title, '') AS title, nullif(overview, '') AS overview,
       list_filter(string_split(coalesce(actors, ''), '|'), lambda a: a <> '') AS actors
FROM enriched_movies
"""
