"""A small edge-case dataset. All of it, including the corrupt text, is synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from tests.support import film, page

LARGE_INT = 2**40
NEW_YEAR = datetime(2024, 1, 1)
NEW_YEAR_EPOCH_SECONDS = 1_704_067_200
EXPORT_INTERVAL = timedelta(minutes=25)
EDGE_CASE_KEYS = {
    "": "",
    "a`.b": 1,
    "${name}": "left by a template",
    "table_segment": "x",
}
GENRES = """[{'id': 1, 'name': ''}, {'name': 'Drama'}, {'name': "Kid's"}, {'name': 'Drama'}]"""


def _build_pages() -> list[str]:
    pages = [
        page(
            1,
            {
                "title": "Harbor",
                "Budget": "$10–12 million",
                "Box office": "$10–12 million",
            },
        ),
        page(1, {"title": "Harbor (copy)", "url": "u1"}),
        page(
            2, {"url": "u1", "Director": None, "Released": None, "Release date": "1999"}
        ),
        page(
            3,
            {
                "Release Date": "July 14, 2006",
                "Length": ["1 hour", None, "45"],
                "url": "",
            },
        ),
        page(
            4,
            {
                "Starring": ["B.\u00a0 Moss[1]", None, "", "B. Moss", ["x", 1]],
                "Language": [],
            },
        ),
        page(
            5,
            {
                "Box office": ["$1.234.567"],
                "Language": "English",
                "budget": 5,
                "url": "",
            },
        ),
        page(
            6,
            {
                "Box office": 12,
                "Language": ["English"],
                "French": None,
                "Hangul": ["a", "b"],
            },
        ),
        page(
            7,
            {
                "Box office": "$ 1.25 Billion",
                "Budget": "$4[2] million",
                "Silent": {"a": "é"},
            },
        ),
        page(
            8,
            {
                "Running time": "95 minutes\n",
                "Budget": "$1\r-2 million\n$3-4",
                **EDGE_CASE_KEYS,
            },
        ),
        page(
            9,
            {
                "Release date": "February 31, 1996",
                "title": ["In", "Two"],
                "record_no": True,
            },
        ),
        page(10, {"No. of episodes": None}),
        page(
            11,
            {
                "Release date": "0000",
                "Directed by": ["C. Reed", "C.  Reed"],
                "imdb_id": "x",
            },
        ),
        page(
            12,
            {
                "Release date": "0042x07😀14",
                "Running time": "",
                "Box office": "$1,234 million",
            },
        ),
        {
            "imdb_link": "tt12345678",
            "Directed by": "Zoë 😀",
            "Writer(s)": "a",
            "Story by": "c",
        },
        {
            "imdb_link": None,
            "Director": "D",
            "title": " HARBOUR (1999 film) ",
            "year": 2000,
        },
        {
            "imdb_link": ["tt0000001"],
            "Director": "D",
            "title": "Harbor",
            "year": "1999",
        },
        {"Director": "D", "title": "Hárbör", "year": 1998},
        {"Director": "D", "title": "Harbor", "year": 1999.5},
        {"Director": "D", "title": "(film)", "year": 1999},
        {"Born": "1950", "imdb_link": "tt0000050"},
        {},
    ]
    json_records = [
        json.dumps(record, ensure_ascii=i % 2 == 0) for i, record in enumerate(pages)
    ]
    duplicate_key_record = (
        '{"imdb_link": "tt0000001", "Director": "X", "imdb_link": "tt0000013"}'
    )
    invalid_records = [
        "",
        "[]",
        "null",
        '"text"',
        "{'a': 1}",
        '{"a": 1} junk',
        '{"a": 1},{}',
        '{"a',
    ]
    return [*json_records, duplicate_key_record, *invalid_records]


def _build_metadata() -> list[dict]:
    zeros = {"budget": "0", "revenue": "0", "runtime": "0.0"}
    rows = [
        film(
            1,
            title="Harbor",
            release_date="1999-05-01",
            genres=GENRES,
            vote_average="7",
            **zeros,
        ),
        film(
            1, title="Harbor again", release_date="1999-05-01", budget="5", revenue="9"
        ),
        film(
            2,
            id=" +2 ",
            title="",
            budget=" ",
            video="True",
            original_language="",
            genres="[]",
        ),
        film(
            3,
            release_date="1953-08-05",
            title="NA",
            overview='A "b", c\r\nd\\ \n',
            **zeros,
        ),
        film(
            4,
            id=str(LARGE_INT),
            revenue="junk",
            runtime="1e400",
            vote_count="2.5",
            tagline=" x ",
        ),
        film(
            5,
            id=None,
            release_date="1950-01-01",
            popularity=".5e1",
            original_language="en",
        ),
        film(6, id="1", title=" ", video="", release_date="0001-01-01", **zeros),
        film(7, release_date="1991-01-01", genres=GENRES, vote_average="5.5", **zeros),
        film(
            8,
            release_date="2016-02-29",
            vote_average="3",
            budget="7",
            revenue="2.5",
            runtime="-1",
        ),
        film(9, adult="True", budget="junk"),
        film(11, adult="False ", title="Padded"),
        film(12, overview="Cut off"),
        {"adult": " in the middle", "belongs_to_collection": "1.5", "id": "1999-01-01"},
        film(13, title="😀", original_language="😀", overview="\r"),
        film(14, imdb_id="", title=None),
        film(15, imdb_id=None, title="Harbor", release_date="2001-01-01"),
        film(16, imdb_id="tt0000016\n", id="2"),
        {"adult": None},
    ]
    return [{**row, "row_no": i * 1000 - 3000} for i, row in enumerate(rows)]


def _build_updates() -> list[dict]:
    updates = [
        (5, film(1, title="Newer")),
        (1, film(1, title="Late")),
        (5, film(1, title="Same time, later arrival")),
        (3, film(2, adult="True", budget="junk")),
        (2, film(2, title="Must not revive")),
        (1, film(20, title="New")),
        (2, film(20, title="New")),
        (3, film(20, title=None, imdb_id="tt0000003")),
        (None, film(7, title="No time")),
        (9, film(7, budget="1,200,000", release_date="2023-02-30")),
        (9, film(8, id="x")),
        (1, film(3, adult=None)),
        (2, film(3, title="Back")),
    ]
    return [
        {
            **row,
            "update_no": i * 7,
            "exported_at": step and NEW_YEAR + step * EXPORT_INTERVAL,
        }
        for i, (step, row) in enumerate(updates)
    ]


def _ratings(seed: int, timestamps: list) -> list[tuple]:
    choice = random.Random(seed).choice
    user_ids = [None, -1, LARGE_INT, *range(12)]
    film_ids = [None, 1, 1, 1, 2, 3, 7, 8, 99, LARGE_INT]
    ratings = [
        None,
        float("nan"),
        float("inf"),
        0.0,
        3.7,
        0.5,
        1.5,
        3.0,
        *[4.0, 4.5, 5.0] * 2,
    ]
    rows = [
        (choice(user_ids), choice(film_ids), choice(ratings), choice(timestamps))
        for _ in range(400)
    ]
    return [*rows, *rows[:30], (None, None, None, None), (None, 55, 2.0, 1)]


def _build_feed() -> list[tuple]:
    offsets = [0, 1800, 3601, 5401, 9000, -86_400, -1, 86_400, 3 * 86_400]
    timestamps = [
        None,
        -1,
        0,
        2**63 - 1,
        *(NEW_YEAR_EPOCH_SECONDS + offset for offset in offsets * 2),
    ]
    choice = random.Random(3).choice
    hours = [0, 3, 24, 48, 49, 72, 73, 200]
    return [
        (*row, NEW_YEAR + timedelta(hours=choice(hours)))
        for row in _ratings(2, timestamps)
    ]


def _files(contents: list[str]) -> list[tuple]:
    return [(i * 5 - 10, "same name", content) for i, content in enumerate(contents)]


def build_tables() -> dict[str, list]:
    """Return the rows of every table, keyed by table name."""
    new_pages = [
        page(30, {"Box Office": "$1 million", "year": "2024"}),
        4,
        "{}",
        page(1),
        {},
    ]
    wiki_files = [
        json.dumps(new_pages, indent=2),
        json.dumps(
            [
                page(31, {"Budget": "$2 million", "Starring": None}),
                page(30, {"title": "B"}),
            ]
        ),
        '[null, {"imdb_link": "tt0000032", "Director": [], "title": 1, "title": "Last"}]',
        *["", "[]", "[]", "{}", "[{}] x", '[{"a": 1}, {"b', "<html>", "null"],
    ]
    metadata_files = [
        "\N{BYTE ORDER MARK}id,adult,imdb_id,overview,extra\r\n\r\n"
        + '30,False,tt0000030,"a,""b""\r\nc\\",x\r\n31\r\n',
        'adult,imdb_id,budget,title,id\nFalse,tt0000031,0,5" tall,31\nFalse,tt0000032,junk,"NA",32',
        *[
            'id,title\n1,"cut',
            "id\n1,2\n",
            "",
            "\n",
            "id,title",
            'id\n""\n',
            "id,title",
        ],
    ]
    header = "userId,movieId,rating,timestamp"
    rating_files = [
        f"\N{BYTE ORDER MARK}\n{header}\r\n1,30,4.0,5\r\n\r\n 2 ,31, 45e-1 ,NA\n"
        + f",,,\n{header}\n1,2\n1,2,3,4,5\n \n",
        "rating,timestamp,movieId,userId\n5,-1,30,7\nInfinity,1,1,1\n1,1.0,1,1\n1,1,1,1\r1",
        *[
            "",
            header,
            f"{header},more\n1,1,1,1,1",
            "1,30,4.0,5",
            *[f"{header}\n9,30,0.5,1"] * 2,
        ],
    ]
    timestamps = [
        None,
        0,
        -5,
        2**63 - 1,
        -(2**63),
        253_402_300_799,
        1_678_586_400,
        *[10**9] * 9,
    ]
    return {
        "wiki_records": [
            (i * 600 - 1500, text) for i, text in enumerate(_build_pages())
        ][::-1],
        "film_metadata": _build_metadata()[::-1],
        "metadata_updates": _build_updates(),
        "ratings": _ratings(1, timestamps),
        "rating_feed": _build_feed(),
        "wiki_files": _files(wiki_files),
        "metadata_files": _files(metadata_files),
        "rating_files": _files(rating_files),
    }
