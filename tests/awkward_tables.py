"""Small versions of all input tables, populated with edge cases.

All titles, names, API responses and malformed lines are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta

from reelrank.settings import EMBEDDING_WIDTH, ENCODER_WIDTH

HUGE_ID = 999_999_999_999_999_937
MOVIE_IDS = [*range(1, 59), -3, HUGE_ID]
HOT_USER = 7
USER_IDS = [*range(1, 16), -5, 2**32 + 1, HUGE_ID, HUGE_ID + 1]
NEW_YEAR = datetime(2025, 1, 1)

TITLES = [
    None,
    "",
    "(1999)",
    "No year",
    "Blank after (1999) ",
    "Line feed after (1999)\n",
    "Short (199)",
    "Other digits (١٩٩٩)",
    "Two (1980) (1990)",
    "  Spaces   (0007)",
    "Tab\t(2001)",
    "Shared (1987)",
    "Shared (1987)",
]
GENRES = [
    None,
    "",
    "|",
    "Saga|Saga",
    "saga|",
    " Saga|Farce",
    "Éclat|\U0001f39e|～",
    "Zoo",
]
OVERVIEWS = [
    None,
    "",
    " \t ",
    "!!! ...",
    '  padded, "quoted" \\ and\nbroken\r\nover\rlines　',
    "ends in a backslash\\",
    '",\n17,"fake row"',
    "ONE two three Four",
    "four, three; two one one",
    "one two three four",
    "one two three four five six seven eight",
    "Жврелк ぬぺろ café cafe 42 x_y",
]
ACTORS = [
    None,
    "",
    "[]",
    '["Ann Lee", " Bo, Jr ", "", "D\\u00e9", "E", "F"]',
    '["Ann Lee", 3]',
    '["Ann Lee", null]',
    "['Ann Lee', 'Bo']",
    " Ann Lee ,,Bo ",
    "Lee, Ann| Bo ||",
    "Ann Lee|Ann Lee|ANN LEE|Ann-Lee|Zoë \U0001f39e",
]
BAD_RATING_LINES = [
    None,
    "",
    "user::movie::rating::epoch",
    "1::2::3",
    "1::2::3::4::5",
    "1::2::3::4::",
    "::::::",
    "1:::2::3::4",
    "1\t2\t3\t4",
    " 1::2::3::4",
    "1::-2::3::4",
    "١::2::3::4",
    "1234567890123456789::2::3::4",
    "1::2::0::4",
    "1::2::3.5::4",
    "1::2::05::4",
    "1::2::3::",
    "1::2::3::4\n",
    "1::2::3::1735689600000",
]
MOVIE_LINES = [
    None,
    "",
    "1::Café \u0085ÿ (1950)::Saga|Saga||Farce",
    "1::Earlier loses to this::",
    "2::::",
    "3::(1999)::|",
    '0070::A lone " quote  (2001):: Saga',
    "71::Colon:::Saga",
    "72::One::Two::Saga",
    "x::Bad id::Saga",
    "73::Missing genres",
]
USER_LINES = [
    None,
    "",
    "1::F::01::007::00501",
    "2::f::::x::",
    "3::::n/a::::1",
    "a::F::1::1::1",
    "4::M",
]
METADATA_RESPONSES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '[{"title": "In a list"}]',
    '{"title": "Cut off',
    '{"title": "Trailing"} text',
    "{'title': 'Single quotes'}",
    ' {"title": "", "overview": null, "genres": null, "credits": {"cast": []}}\n',
    '{"title": "Caf\\u00e9 \\ud83c\\udf9e", "overview": " a,\\n\\"b\\" ", "credits": null}',
    '{"genres": [{"id": 1}]}',
    '{"genres": [null]}',
    '{"genres": ["Saga"]}',
    '{"credits": {"cast": [{"name": null}]}}',
    '{"credits": {"crew": [{"job": "Director"}]}}',
    '{"credits": {"crew": [{"job": "director"}, {"name": "No job"}, null]}}',
    json.dumps(
        {
            "title": "Full",
            "release_date": "2001-02-03",
            "genres": [{"name": "Saga"}, {"name": "Saga"}],
            "credits": {
                "cast": [{"name": f"Actor é {n}"} for n in range(12)],
                "crew": [
                    {"name": name, "job": "Director"} for name in ("Di", "Di", 'J "R"')
                ],
            },
        }
    ),
]


def _make_ratings(rng: random.Random) -> list[tuple]:
    def make_rating(user_id: int, rating: int | None) -> tuple:
        timestamps = [rng.randrange(10**9, 2 * 10**9) for _ in range(4)]
        epoch = rng.choice([None, 1_600_000_000, *timestamps])
        return user_id, rng.choice([*MOVIE_IDS[:50], HUGE_ID, -3, 999]), rating, epoch

    rating_counts = {user_id: rng.randrange(45, 75) for user_id in USER_IDS}
    rating_counts |= {1: 1, 2: 4, 3: 5, 4: 14, 5: 15, HOT_USER: 450}
    rating_values = [None, 1, 2, 3, 4, 4, 5, 5]
    rows = [
        make_rating(user_id, rng.choice(rating_values))
        for user_id, count in rating_counts.items()
        for _ in range(count)
    ]
    rows += [make_rating(20, None) for _ in range(10)] + [
        make_rating(21, 2) for _ in range(10)
    ]
    rows += [(22, 30, 5, 1_500_000_000)] * 12 + [
        (6, 998, 5, 2 * 10**9),
        (6, 997, None, 1),
    ]
    boundary_epochs = [
        -(2**63),
        -62_135_596_801,
        -62_135_596_800,
        -1,
        0,
        253_402_300_799,
        253_402_300_800,
    ]
    rows += [(23, 31, 4, epoch) for epoch in [*boundary_epochs, 2**63 - 1]]
    return rows + [(24, 32, 0, 1), (24, 33, -1, 2), (24, 34, 9, 3)]


def _random_vector(rng: random.Random, dim: int) -> list[float]:
    return [rng.gauss(0.2, 1) / math.sqrt(dim) for _ in range(dim)]


def _make_invalid_vectors(rng: random.Random, dim: int) -> list[list]:
    return [
        [*_random_vector(rng, dim - 1), value]
        for value in (None, math.nan, math.inf, -math.inf)
    ]


def _pad_with_defaults(edge_cases: list, default_factory) -> list:
    return edge_cases + [
        default_factory(movie_id) for movie_id in MOVIE_IDS[len(edge_cases) :]
    ]


def _make_catalogue_tables(rng: random.Random) -> dict[str, list]:
    def random_labels(prefix: str, cardinality: int, count: int) -> list[str]:
        return [f"{prefix}{rng.randrange(cardinality)}" for _ in range(count)]

    titles = _pad_with_defaults(
        TITLES, lambda movie_id: f"Movie {movie_id} ({1950 + movie_id % 70})"
    )
    genres = _pad_with_defaults(
        GENRES * 3, lambda _: "|".join(random_labels("Genre ", 20, 2))
    )
    overviews = _pad_with_defaults(
        OVERVIEWS, lambda _: " ".join(random_labels("word", 200, 12))
    )
    actors = _pad_with_defaults(
        ACTORS * 2, lambda _: "|".join(random_labels("Actor ", 50, 3))
    )
    edge_case_vectors = [
        *_make_invalid_vectors(rng, EMBEDDING_WIDTH),
        [0.0] * EMBEDDING_WIDTH,
    ]
    vectors = {
        movie_id: _random_vector(rng, EMBEDDING_WIDTH)
        for movie_id in [*MOVIE_IDS, 999]
        if movie_id != 40
    }
    vectors |= dict(zip([41, 42, 43, 44, 10], edge_case_vectors))
    enriched_ids = [*MOVIE_IDS[:33], 999]
    return {
        "movies": list(zip(MOVIE_IDS, titles, genres)),
        "overview_embeddings": [
            (movie_id, *vector) for movie_id, vector in vectors.items()
        ],
        "enriched_movies": [
            (movie_id, 1, title, "", None, overview, cast, "Di")
            for movie_id, title, overview, cast in zip(
                enriched_ids, titles, overviews, actors
            )
        ],
    }


def _make_provider_tables() -> dict[str, list]:
    next_day = NEW_YEAR + timedelta(days=1)
    responses = [
        (100 + index, NEW_YEAR, 200, body)
        for index, body in enumerate(METADATA_RESPONSES)
    ]
    responses += [
        (200, next_day, 429, "{}"),
        (200, NEW_YEAR, 200, METADATA_RESPONSES[-1]),
    ]
    responses += [(201, next_day, None, None)]
    responses += [
        (202, next_day, 404, None),
        (202, next_day, 200, METADATA_RESPONSES[-1]),
        (202, NEW_YEAR, 200, "{}"),
    ]
    provider_ids = [
        *range(100, 100 + len(METADATA_RESPONSES)),
        200,
        201,
        202,
        202,
        203,
        None,
    ]
    links = [
        (movie_id, "code", provider_id)
        for movie_id, provider_id in zip(MOVIE_IDS[::-1], provider_ids)
    ]
    return {
        "metadata_responses": [
            (index, *response) for index, response in enumerate(responses)
        ],
        "movie_links": [*links, (1, None, 202), (12345, None, 202)],
    }


def _make_raw_line_tables(rng: random.Random, ratings: list[tuple]) -> dict[str, list]:
    timestamps = [1_600_000_000, 1_900_000_000, 86_399]
    rating_lines = [
        f"{user_id}::{movie_id}::{rng.randint(1, 5)}::{rng.choice(timestamps)}"
        for user_id, movie_id, *_ in rng.sample(ratings, 150)
    ]
    rating_lines += [
        *BAD_RATING_LINES,
        "007::030::5::0000000001",
        "500::600::4::9999999999",
    ] * 2
    lines_by_file = {
        "movies.dat": MOVIE_LINES * 2,
        "users.dat": USER_LINES * 2,
        "notes.txt": ["x"],
    }
    delivery_lines = [
        (file_name, None if line is None else line.encode("latin-1"))
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return {
        "rating_lines": [
            (index, NEW_YEAR, line) for index, line in enumerate(rating_lines)
        ],
        "delivery_lines": [(index, *line) for index, line in enumerate(delivery_lines)],
    }


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(5)
    ratings = _make_ratings(rng)
    scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -1.0,
        *(n / 4 for n in range(1, 20)),
    ]
    encoder_vectors = [_random_vector(rng, ENCODER_WIDTH) for _ in range(20)]
    encoder_vectors += [
        None,
        [],
        encoder_vectors[0][:10],
        *_make_invalid_vectors(rng, ENCODER_WIDTH),
    ]
    raters = [
        (
            user_id,
            rng.choice(["F", "M", "f", None]),
            age,
            rng.choice([0, 1, 2, 99, None]),
            "00501",
        )
        for user_id in [*USER_IDS[2:], HOT_USER, 900]
        for age in [rng.choice(["1", "025", "n/a", " 18", "1234567890", None])]
    ]
    candidates = [
        (
            user_id,
            rng.choice([*MOVIE_IDS, 996]),
            recommender,
            rng.choice(scores),
            rng.choice(scores),
        )
        for user_id in [*USER_IDS, 900]
        for recommender in rng.sample(["collab", "content", "Collab"], 2)
        for _ in range(60)
    ]
    return {
        "ratings": ratings,
        "raters": raters + raters[:2],
        "occupations": [(0, "other"), (1, "pilot"), (2, "pilot")],
        "encoder_vectors": [
            *enumerate(encoder_vectors),
            (0, encoder_vectors[0]),
            (1, encoder_vectors[2]),
            (2, None),
        ],
        "candidate_scores": candidates,
        **_make_catalogue_tables(rng),
        **_make_provider_tables(),
        **_make_raw_line_tables(rng, ratings),
    }
