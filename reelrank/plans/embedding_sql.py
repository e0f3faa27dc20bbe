"""DuckDB reference queries for the embedding jobs that can be expressed in SQL."""

from reelrank.plans.common_sql import PLOT_VECTORS

_OUTER_SPACE = r"'^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$'"

EMBEDDING_TEXTS = f"""
WITH listed AS (
    SELECT movie_id, regexp_replace(coalesce(overview, ''), {_OUTER_SPACE}, '', 'g') AS plot,
           coalesce(actors, '') AS names, CASE WHEN json_valid(actors) THEN actors END AS doc
    FROM enriched_movies
),
leads AS (
    SELECT movie_id, plot, (
        CASE WHEN json_type(doc) = 'ARRAY'
                  AND list_filter(json_type(doc, '$[*]'), lambda t: t <> 'VARCHAR') = []
             THEN json_extract_string(doc, '$[*]')
             ELSE list_filter(
                 list_transform(
                     string_split(names, if(contains(names, '|'), '|', ',')),
                     lambda n: regexp_replace(n, {_OUTER_SPACE}, '', 'g')),
                 lambda n: n <> '')
        END)[:5] AS lead_actors
    FROM listed
)
SELECT movie_id, lead_actors,
       CASE WHEN lead_actors <> []
            THEN plot || chr(10) || chr(10) || 'Starring: ' || array_to_string(lead_actors, ', ')
            ELSE coalesce(nullif(plot, ''), 'No description available.')
       END AS text
FROM leads
"""

EMBEDDING_QUALITY = f"WITH {PLOT_VECTORS}" + "UNION ALL".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY movie_id HAVING count(*) > 1))
           AS repeated_ids,
       count(*) FILTER (embedding IS NULL) AS null_vectors,
       count(*) FILTER (len(embedding) <> {width}) AS wrong_length,
       count(*) FILTER (len(list_filter(embedding, lambda x: isfinite(x))) < len(embedding))
           AS bad_values,
       count(*) = count(DISTINCT movie_id)
           AND null_vectors + wrong_length + bad_values = 0 AS passed
FROM {table}
"""
    for name, table, width in [
        ("encoder_vectors", "encoder_vectors", 768),
        ("overview_embeddings", "plot_vectors", 64),
    ]
)
