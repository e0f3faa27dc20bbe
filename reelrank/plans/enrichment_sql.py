"""DuckDB reference queries for the enrichment jobs."""

_RESPONSES = """
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM metadata_responses
),
flattened AS (
    SELECT *, doc ->> 'title' AS title, doc ->> 'release_date' AS release_date,
           doc ->> 'overview' AS overview,
           list_transform(json_extract(doc, '$.genres[*]'), lambda e: e ->> 'name') AS genres,
           list_transform(json_extract(doc, '$.credits.cast[*]'), lambda e: e ->> 'name') AS actors,
           list_transform(
               list_filter(
                   json_extract(doc, '$.credits.crew[*]'), lambda e: (e ->> 'job') = 'Director'),
               lambda e: e ->> 'name') AS directors
    FROM documents
),
replies AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                   WHEN doc IS NULL THEN 'bad_json'
                   WHEN list_filter(genres || actors || directors, lambda n: n IS NULL) <> []
                       THEN 'missing_name'
              END AS reason
    FROM flattened
)"""

_PENDING_MOVIES = f"""{_RESPONSES},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY provider_id) AS attempts FROM replies
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
due AS (
    SELECT * REPLACE (
        coalesce(attempts, 0) AS attempts, if(attempts IS NULL, 'no_response', reason) AS reason)
    FROM movie_links LEFT JOIN latest USING (provider_id)
    WHERE provider_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)
      AND movie_id NOT IN (SELECT movie_id FROM enriched_movies)
)"""

FLATTENED_RESPONSES = f"""
WITH {_RESPONSES}
SELECT response_id, provider_id, title, release_date, overview, genres, actors, directors
FROM replies WHERE reason IS NULL
"""

ENRICHMENT_COUNTERS = f"""
WITH {_PENDING_MOVIES}
SELECT count(*) - count(reason) AS processed, (SELECT count(*) FROM movies) - count(*) AS skipped,
       count(reason) AS failed, (SELECT count(*) FROM movies) AS total
FROM due
"""

RETRY_LIST = f"""
WITH {_PENDING_MOVIES}
SELECT movie_id, provider_id, attempts, http_status, reason FROM due WHERE reason IS NOT NULL
"""

NEWLY_ENRICHED = f"""
WITH {_PENDING_MOVIES}
SELECT movie_id, provider_id, nullif(title, '') AS title, nullif(release_date, '') AS release_date,
       nullif(array_to_string(genres, '|'), '') AS genres, nullif(overview, '') AS overview,
       nullif(array_to_string(actors[:10], '|'), '') AS actors,
       nullif(array_to_string(directors, '|'), '') AS directors
FROM due WHERE reason IS NULL
"""
