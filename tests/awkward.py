"""A small synthetic dataset of edge cases for the tests."""

import json
import random
from datetime import UTC, datetime

USERS = [0, -7, 2**40, *range(1, 25)]
MOVIES = [0, -3, 2**62, *range(1, 130)]
TITLES = [
    None,
    "",
    "   ",
    "(1999)",
    "Long Road, The (2001)",
    "Long Road, The (2001) ",
    "Two\nLines, An\t(2003)",
    "Ends In A Break, The\n",
    "Echo (1999) (2004)",
    'Say "Hi", A (0000)',
    "Range (1999-2001)",
    "Wide Digits (１９９９)",
    "雲 Cloud\u00a0Nine (2010)",
    "Back\\slash $1 (2030)",
]
GENRES = [
    None,
    "",
    "Drama",
    "Drama|",
    "Sci-Fi| Action",
    "DRAMA|Drama",
    "(no genres listed)",
    "Comedy|Drama",
]
TAGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Funny",
    " funny |Cult Film",
    'a,"b"\\',
    "x\r\ny",
    "tab\tbed",
    "no\u00a0break",
]
TAGS += [
    "cafe\u0301",
    "café",
    "🎬 epic",
    "～ wave",
    "||",
    "the",
    "in space",
    "long " * 500,
]
TIMES = [
    None,
    0,
    -86_401,
    982_720_000,
    1_000_000_000,
    1_000_000_000,
    1_200_000_000,
    1_700_000_000,
]
OUT_OF_RANGE_TIMES = [1_700_000_000_000, -(2**63), 2**63 - 1]
CSV_LINES = {
    "ratings": [
        "1,2,3.5,4",
        '"1","2","",""',
        "1,2,3,5,4",
        "1,2,3.,4",
        " 1,2,3,4",
        f"{10**18},2,3,4",
        "1,2,3,4\n",
        "",
    ],
    "tags": [
        '1,2,"a ""b"", c",4',
        '1,2,a"b,4',
        '1,2,"open,4',
        "1,500,NA,",
        '1,3,"",1',
        "1,4, x\\ ,2020-01-01",
        ",,,",
    ],
    "movies": [
        "500,New (2020),Drama",
        "500,Newer (2021),",
        '2,"Road, The (1990)",Comedy',
        "x,y,z",
        '3,"a"b,c',
        "4,,",
    ],
}


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    def random_user_id() -> int:
        return choice([0, choice(USERS[:-2]), choice(USERS[:-2])])

    def random_movie_id() -> int:
        return choice([1, choice(MOVIES), choice(MOVIES)])

    def random_timestamp() -> datetime:
        return datetime.fromtimestamp(
            choice([-15, 1_735_700_000]) + rng.randrange(80) / 2, UTC
        )

    def random_vector() -> list[float]:
        return [rng.randint(-2, 4) / 4 for _ in range(50)]

    def make_title(movie_id: int) -> str | None:
        return (
            TITLES[movie_id]
            if 0 <= movie_id < len(TITLES)
            else f"Saga {movie_id % 9} ({1995 + movie_id % 12})"
        )

    def make_rating_event() -> tuple:
        values = (
            random_user_id(),
            random_movie_id(),
            choice([1.0, 3.4, 5.0]),
            choice(TIMES + OUT_OF_RANGE_TIMES),
        )
        return (
            *(None if rng.random() < 0.05 else value for value in values),
            random_timestamp(),
        )

    def make_movie_message() -> bytes | None:
        text = json.dumps(
            {
                "movieId": choice(["1", "2", "0700", "x", 3]),
                "title": choice(TITLES),
                "genres": choice(GENRES),
            }
        )
        return choice(
            [text.encode()] * 5
            + [None, b"", text.encode()[:-3], b'{"movieId": "1", "title": "\xff"}']
        )

    def make_rating_payload() -> str | None:
        text = json.dumps(
            {
                "userId": choice([1, "2", 2**63]),
                "movieId": choice([3, 4.5]),
                "rating": choice([3, 3.4, "x"]),
            }
        )
        return choice([text, text, f"{text}\n", None, "", text[:-1], "[]"])

    ratings = [
        (
            random_user_id(),
            random_movie_id(),
            choice([None, 0.5, 3.0, 4.5, 5.0]),
            choice(TIMES),
        )
        for _ in range(900)
    ]
    ratings += ratings[:40] + [(5, 2, 4.0, time) for time in OUT_OF_RANGE_TIMES]
    ratings += [(23, 129, 4.0, 1_700_000_000), (24, 2, None, None)]
    tags = [
        (
            random_user_id(),
            random_movie_id() % 60,
            choice(TAGS),
            choice(TIMES + OUT_OF_RANGE_TIMES),
        )
        for _ in range(200)
    ]
    events = [make_rating_event() for _ in range(150)]
    shared_vector = random_vector()
    user_factor_overrides = {1: [0.0] * 50, 2: [-0.25] * 50}
    options = [None, "", "rating", "similarity", "Rating"], [
        None,
        "5",
        "10",
        "20",
        "all",
        "ten",
    ]
    return {
        "ratings": ratings,
        "movie_tags": tags + tags[:10] + [(99, 129, "unlisted", 1)],
        "movies": [
            (movie_id, make_title(movie_id), choice(GENRES)) for movie_id in MOVIES[:-4]
        ],
        "user_factors": [
            (user_id, user_factor_overrides.get(user_id) or random_vector())
            for user_id in USERS
            if user_id % 6 != 3
        ],
        "movie_factors": [
            (key, shared_vector if key % 4 == 0 else random_vector())
            for key in MOVIES
            if key % 11 != 2
        ],
        "rating_events": events + events[:15],
        "rating_files": [
            (f"file_{number}.json", random_timestamp(), make_rating_payload())
            for number in range(40)
        ],
        "movie_messages": [
            (offset, random_timestamp(), make_movie_message()) for offset in range(60)
        ],
        "upload_lines": [
            (f"{dataset}_{part}.csv", line_number, dataset, line)
            for dataset, lines in CSV_LINES.items()
            for part in range(2)
            for line_number, line in enumerate(
                ["\ufeffheader", *rng.sample(lines, len(lines))], 1
            )
        ],
        "dashboard_requests": [
            (
                request_id,
                random_timestamp(),
                choice([None, 77, random_user_id(), random_user_id()]),
                choice([None, random_movie_id()]),
                *map(choice, options),
            )
            for request_id in range(60)
        ],
    }
