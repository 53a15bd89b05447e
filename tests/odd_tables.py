"""Small input tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta

HOT_USER, HOT_ITEM = 2**63 - 1, -(2**63)

TITLES = [
    None,
    "",
    " Lune (1999) ",
    "Lune (1999)",
    "lune (1999)",
    "É",
    "É",
    "\U0001f3ac",
    "ｚ",
]
GENRES = [None, "", "|", " | ", "(none)"]
GENRES += ["Drama", "Drama|Drama|", " Heist | Love Story", "drama|\tWar"]

# A line may contain line separators other than LF.
EXPORT_LINES = [
    '"X","userId","movieId","rating","timestamp","title","genres"',
    '1,7,9,4.5,1500000000,"Lune, La (1999)","Drama|Heist"',
    '1,7,9,4.5,1500000000,"Lune, La (1999)","Drama|Heist"',
    '2,"7","0009","5","0","""Quoted"" \\",Drama',
    '3,9223372036854775807,1,0.5,9999999999,"NA",NA',
    '4,1,1,3.25,1500000000000,"",',
    'word,1,1,03,soon, spaced ,""""',
    '6,1,1,3,-5,"two\rlines","\U0001f3ac "',
    '7,1,1,3,1,"' + '""x' * 5000 + '",long',
    "8,9223372036854775808,1,3,1,a,b",
    "9,1,1a,3,1,a,b",
    "10, 1,1,3,1,a,b",
    "11,+1,1,3,1,a,b",
    "12,٣,1,3,1,a,b",
    '13,1,1,"3,5",1,a,b',
    "14,1,1,3.,1,a,b",
    "15,1,1,.5,1,a,b",
    "16,1,1,3e0,1,a,b",
    "17,1,1,5.5,1,a,b",
    "18,1,1,NA,1,a,b",
    "19,1,1,3 ,1,a,b",
    "20;1;1;3;1;a;b",
    "21,1,1,3,1,a,b,c",
    "22,1,1,3,1,a",
    '23,1,1,3,1,a,"cut sho',
    '24,1,1,3,1,a"b,c',
    '25,1,1,3,1,"a"b,c',
    '"X"x,1,1,3,1,a,b',
    '"X"',
    " ",
    "",
    None,
]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with hot user and item keys, duplicates, boundary IDs and invalid values."""
    rng = random.Random(7)
    users = [0, -5, 2**32 + 1, *range(1, 22)]
    items = [0, 2**32 + 3, *range(1, 28)]

    def generate_timestamp() -> datetime | None:
        year = rng.choice([1969, 2015, 2016, 2016, 2020])
        midnight = datetime(year, rng.choice([1, 3, 12]), rng.choice([1, 8, 31]))
        evening = midnight + timedelta(hours=23, microseconds=rng.randrange(3))
        return rng.choice([None, midnight, evening])

    def generate_rating() -> float:
        return rng.choice(
            [0.5, 1.0, 2.0, 2.5, 3.0, 3.0, 3.5, 3.5, 3.7, 4.0, 4.0, 4.25, 4.5, 5.0]
        )

    def generate_row(user: int, item: int) -> tuple:
        return (
            user,
            item,
            generate_rating(),
            generate_timestamp(),
            rng.choice(TITLES),
            rng.choice(GENRES),
        )

    def generate_random_rows(n: int) -> list[tuple]:
        user_pool = [*users, HOT_USER, 900, 901]
        item_pool = [*items, HOT_ITEM, 800, 801, 802]
        return [
            generate_row(rng.choice(user_pool), rng.choice(item_pool)) for _ in range(n)
        ]

    def shuffle_and_add_ids(rows: list[tuple]) -> list[tuple]:
        return [(3 * i - 10, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]

    invalid_ratings = [None, float("nan"), float("inf"), 0.0, -1.0, 0.49, 5.5]
    invalid_rows = [(900, 800, rating, None) for rating in invalid_ratings]
    invalid_rows += [
        (None, 1, 3.0, None),
        (1, None, 3.0, None),
        (None, None, None, None),
    ]

    dev = [
        generate_row(user, item)
        for user in users
        for item in rng.sample(items, rng.randint(1, 26))
    ]
    dev += [
        generate_row(HOT_USER, item) for item in [*items, *range(100, 220), HOT_ITEM]
    ]
    dev += [generate_row(user, HOT_ITEM) for user in [*users, *range(100, 220)]]
    dev += [generate_row(3, 4)] * 120 + [generate_row(5, 6) for _ in range(4)]
    holdout = generate_random_rows(150) + dev[:9] * 2 + [generate_row(901, 801)]

    arrival_time = datetime(2024, 1, 1)
    submissions = shuffle_and_add_ids(
        [row[:4] for row in generate_random_rows(120) + dev[:30] + invalid_rows]
    )
    feed = [
        (*row, arrival_time + timedelta(hours=rng.randrange(900)))
        for row in submissions
    ]
    catalogue = [*items[2:], HOT_ITEM, *range(100, 110)]
    return {
        "dev_ratings": shuffle_and_add_ids(dev + invalid_rows),
        "holdout_ratings": shuffle_and_add_ids(holdout + invalid_rows),
        "rating_feed": feed + feed[:20] + feed[:1] * 40,
        "movies": [(item, rng.choice(TITLES), rng.choice(GENRES)) for item in catalogue]
        + [(800, "New", "Drama|Unheard Of|Heist"), (801, "Newer", "Unheard Of")],
        "score_requests": shuffle_and_add_ids(
            [(*row[:2], arrival_time) for row in holdout + invalid_rows]
        ),
        "rating_export": [
            (i, f"part {i % 3}.csv", line) for i, line in enumerate(EXPORT_LINES)
        ],
    }
