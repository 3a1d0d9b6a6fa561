"""Small input tables with many edge-case rows. All data, including the corrupt lines, is synthetic test data."""

import math
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import cycle

import numpy as np

ITEMS = [0, -5, 2**63 - 1, -(2**63), 2**32 + 7, *range(1, 41)]
USERS = [0, -5, 2**63 - 1, 2**32 + 7, *range(1, 330)]
HOT_USER, HOT_ITEM, SEEN_EVERYTHING = 7, 3, 9
TITLES = [
    None,
    "",
    " padded ",
    'a "quoted" one',
    "Same",
    "Same",
    "same",
    "Émile",
    "～",
    "\U0001f3ac",
    "a::b",
]
GENRES = [None, "", "Drama", "drama| DRAMA |Comedy", "|War||", "Comedy|Ébène", "\tWar"]

EDGE_CASE_RATING_LINES = [
    "",
    " \t ",
    "::",
    "::::::",
    "user::item::stars::time",
    "1::2",
    "1,2,3.0,4",
    "1:::2::3::4",
    "1::2:::3",
    "12.0::2::3",
    "1::9223372036854775808::3",
    "-9223372036854775808::0000000000000000000000002::3",
    "١::2::3",
    "1::2::NaN",
    "1::2::Infinity",
    "1::2::1e999",
    "1::2::3,5",
    "1::2::4d",
    "1::2::0x1p2",
    "1::2::.",
    "1::2::4e",
    "1::2::4\N{LINE SEPARATOR}",
    "1::2::4\x0c",
    "1 1::2::4",
    "+::2::4",
    "\t+1 :: 02\t:: .5 :: +17 ",
    "1::2::4.::1700000000000",
    "1::2::45E-1::-1",
    "1::2::-1::9999999999::more::fields",
    "1::2::10::soon",
    "1::2::4::" + "9" * 5000,
    "900001::777777::4::5",
    "900002::1::4",
]
EDGE_CASE_CATALOG_LINES = [
    "",
    "id::title::genres",
    "41",
    "x::Bad::War",
    " +041 ::Padded",
    "42::",
    "43::Left::Right::War",
]


@cache
def messy_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(11)
    ratings = _generate_ratings(rng)
    raw_ratings = _generate_ratings(rng)
    rating_lines = [
        f"{user}::{item}::{rating}::{int(rated_at.timestamp()) if rated_at else ''}"
        for user, item, rating, rated_at in raw_ratings + ratings[:500]
        if user not in range(100, 140)
    ]
    rating_lines += EDGE_CASE_RATING_LINES * 2
    movies = [
        movie
        for movie in zip([*ITEMS, 500], cycle(TITLES), cycle(GENRES))
        if movie[0] != 6
    ]
    movies += [
        (item, title, "Drama")
        for item, title in zip(
            range(50, 55), ["Same", "Same", None, "～", "\U0001f3ac"]
        )
    ]
    catalog_lines = [
        f"{item}::{title}::{genres}" for item, title, genres in movies[2:]
    ] + ["3::Again", "3::Again"]
    return {
        "ratings": ratings,
        "rating_lines": [
            (3 * n + 1, f"part {min(n % 7, 3)}=%.dat", line)
            for n, line in enumerate(rating_lines)
        ],
        "movies": movies,
        "movie_lines": list(enumerate(catalog_lines + EDGE_CASE_CATALOG_LINES)),
        "new_ratings": _generate_new_ratings(rng),
        "predictions": _generate_predictions(rng),
        "user_factors": _generate_vectors(rng, [*USERS[:-40], 888888]),
        "item_factors": _generate_vectors(
            rng, [item for item in [*ITEMS, 50, 51, 999] if item not in (4, 39)]
        ),
    }


def _pick(rng, values):
    return values[rng.integers(len(values))]


def _generate_ratings(rng) -> list[tuple]:
    base_dates = [
        datetime(year, month, 1, tzinfo=UTC)
        for year in (1970, 2020, 2021)
        for month in (1, 2, 3, 9)
    ]

    def generate_timestamp():
        return _pick(rng, base_dates) + timedelta(hours=int(rng.integers(-30, 30)))

    rows = []
    for item_index, item in enumerate(ITEMS):
        for _ in range(
            900
            if item_index < 4
            else (
                520
                if item_index < 10
                else 199 + item_index % 7 if item_index < 40 else 12
            )
        ):
            user = _pick(rng, USERS)
            rating = (
                3
                + (user % 2 == item % 2)
                + (item % 3 - 1) / 2
                + int(rng.integers(-2, 2)) / 2
            )
            rows.append(
                (
                    user,
                    item,
                    rating + int(rng.integers(1024)) / 1024 * (item == 2),
                    generate_timestamp(),
                )
            )
    # Five movies with equal mean ratings, so the title breaks the tie; the last two sort differently in UTF-16.
    rows += [
        (USERS[n % 300], item, 4.0, base_dates[5])
        for item in range(50, 55)
        for n in range(501)
    ]
    rows += [
        (SEEN_EVERYTHING, item, 2.0, generate_timestamp()) for item in [*ITEMS, 50, 51]
    ]
    rows += [
        (1000 + n, 38, 0.5, base_dates[-1] + timedelta(days=60)) for n in range(25)
    ]
    rows += [
        (2000, 60, 3.0, None),
        (2000, 61, 1.0, None),
        (2001, 61, 10.0, generate_timestamp()),
        (62, 62, -1.0, generate_timestamp()),
    ]
    rows += [
        (None, 1, 3.0, generate_timestamp()),
        (1, None, 3.0, generate_timestamp()),
        (None, None, None, None),
    ]
    rows += [
        (3000, 1, value, generate_timestamp())
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        (1, 1, value, rated_at)
        for value in (1.0, 5.0)
        for rated_at in (None, base_dates[-1] + timedelta(days=9))
    ]
    rows += [(HOT_USER, HOT_ITEM, 4.5, base_dates[4])] * (len(rows) // 2)
    return [rows[index] for index in rng.permutation(len(rows))]


def _generate_new_ratings(rng) -> list[tuple]:
    rating_counts_by_user = {
        0: 12,
        5000: 10,
        5001: 9,
        5002: 30,
        2**40: 14,
        5003: 1,
        5004: len(ITEMS),
    }
    rows = [
        (user, ITEMS[item_index], float(rng.integers(1, 6)))
        for user, count in rating_counts_by_user.items()
        for item_index in rng.permutation(len(ITEMS))[:count]
    ]
    rows += [
        (5000, 1, 1.0),
        (5000, 1, 1.0),
        (5000, 1, 5.0),
        (5001, 777, 3.0),
        (5002, 2, 0.5),
        (5005, 778, 9.0),
    ]
    return rows + [
        (None, 1, 3.0),
        (5006, None, None),
        (5006, 1, math.nan),
        (3000, 1, math.inf),
    ]


def _generate_predictions(rng) -> list[tuple]:
    rows = [
        (user, item, int(rng.integers(-4, 26)) / 4, model)
        for model in ("b", "B", "\U0001f3ac", "～")
        for user in USERS[:25]
        for item in [*ITEMS, 500, 777]
        for _ in range(_pick(rng, [0, 1, 1, 1, 1, 1, 2]))
    ]
    rows += [(*row[:3], "copy of b") for row in rows if row[3] == "b"]
    rows += [(888888, 1, 3.0, "b"), (None, 1, 3.0, "b"), (1, None, 3.0, "B")]
    return rows + [(1, 1, value, "broken") for value in (None, math.nan, math.inf)]


def _generate_vectors(rng, ids: list[int]) -> list[tuple]:
    vectors = rng.normal(0.6, 0.4, (len(ids), 8))
    vectors[[1, 13]] = 0
    vectors[14::3] = vectors[2]
    return list(zip(ids, vectors.tolist()))
