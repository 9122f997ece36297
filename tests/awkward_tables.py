"""Input tables covering edge cases. All names, values and malformed text are synthetic."""

import json
import random

from tests.support import (
    INF,
    NAN,
    document,
    make_feed_row,
    run_timestamp,
    make_response_rows,
    make_snapshot_rows,
    run_stamp,
)

RATE = "death_rate_per_100k"
INCIDENCE = "incidence_per_1000"
NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_FEEDS = [
    make_feed_row("a"),
    make_feed_row("a_b", RATE, "RATE_X"),
    make_feed_row("côte d+1", INCIDENCE),
    make_feed_row("second"),
    make_feed_row("side", "doses given/%"),
    make_feed_row("silent"),
    make_feed_row("page"),
    make_feed_row("blank", RATE),
    (
        "twin",
        "https://feeds.example/twin.csv",
        "bronze/malaria/a_",
        "year",
        "clinic_visits",
    ),
    ("everything", "https://feeds.example/all.csv", "", "v", "admissions"),
]

_FETCHES = [
    (fetch_id, name, run_stamp(day), run_timestamp(day, fetch_id), status)
    for fetch_id, (name, day, status) in enumerate(
        [
            ("a", 1, 200),
            ("a", 2, 399),
            ("a", 3, 400),
            ("a", 4, None),
            ("a_b", 1, 200),
            ("a_b", 2, 503),
            ("a_b", 4, 200),
            ("côte d+1", 2, 200),
            ("page", 1, 200),
            ("page", 2, 200),
            ("blank", 1, 200),
            ("blank", 2, 200),
            ("retired", 1, 200),
            ("retired", 4, 200),
            ("second", 1, 200),
            ("second", 2, 200),
            ("side", 1, 500),
            ("side", 4, 200),
        ],
        start=1,
    )
]

_FEED_LINES = [
    *make_response_rows(
        1,
        "",
        " \r",
        "Entity,Code,Year,v\r",
        "Kenya,KEN,2000,1.5\r",
        '" Ghana ",GHA,2000,""2""',
        '"Korea, South",KOR,2000,3',
        '"Say ""hi"", then",,2001,""',
        '"Open, quote,X,2000,4',
        "",
        "Short,2000,4",
        "Long,LNG,2000,5,6",
        "Entity,Code,Year,v",
        ",,,",
        "Kenya,KEN,2000,1.5\r\r",
        WIDE_SPACE,
    ),
    *make_response_rows(
        2,
        "Year,V,Entity,Code,v",
        "2000,9,Kenya,KEN,0",
        "2001,9,Kenya,KEN,4",
        f"2001.0,9,{NBSP}Kenya,KEN,5",
    ),
    *make_response_rows(3, "Entity,Year,v", "Never,2000,1"),
    *make_response_rows(5, "entity,year,rate_x", "Kenya,2000,7"),
    *make_response_rows(
        7,
        '" Entity ","YEAR",Rate X',
        "Kenya,2001,inf",
        "Kenya,2001,2",
        "World,2002,-3",
        'C:\\x "y",2002,1',
    ),
    *make_response_rows(
        8, "entity,year,v", "Kenya,2001,1e3", ",2001,.5", "Kenya,n/a,1"
    ),
    *make_response_rows(9, "entity,year,v", "Older,2000,1"),
    *make_response_rows(
        10, "<html>", "", "<body>Back soon</body>", "one, two", "</html>", ""
    ),
    *make_response_rows(11, 'enti"ty,year,v', "Kenya,2000,1"),
    *make_response_rows(12, "", "\t"),
    *make_response_rows(13, "entity,year", "Gone,2000"),
    *make_response_rows(14, "year,entity,entity"),
    *make_response_rows(15, "entity,year,v", "Kenya,2001,6"),
    *make_response_rows(18, "entity,year,v"),
    *make_response_rows(99, "entity,year,v", "Unlogged,2000,1"),
]

_COLUMNS = ["Entity", "Year", "v"]
_VALID_DOCUMENT = document(_COLUMNS, ("Kenya", "2000", "1"), dataset_name="junk")
_ENVELOPE_BODIES = {
    f"a_{run_stamp(1)}.json": (
        5,
        document(
            [*_COLUMNS, " V "], ("Kenya ", "2000", "1", "8"), (None, "2e3", "x", "-0")
        ),
    ),
    f"a_{run_stamp(2)}.json": (5, _VALID_DOCUMENT),
    f"a_{run_stamp(3)} (copy).json": (9, _VALID_DOCUMENT),
    f"a_{run_stamp(4)}.json\n": (9, _VALID_DOCUMENT),
    f"a_b_{run_stamp(1)}.json": (
        1,
        json.dumps(
            {
                "data": [
                    {"rate x": "2", "year": "2000", "entity": 'Côte "d"\n'},
                    {"entity": "World", "more": None},
                    {},
                ],
                "columns": ["entity", "year", "rate x", "year"],
                "dataset_name": "a_b",
                "record_count": "3",
            }
        ),
    ),
    f"côte d+1_{run_stamp(1)}.json": (
        1,
        document(_COLUMNS, ("World", "2001", "INF"), ("World", "2001.5", "1")),
    ),
    f"second_{run_stamp(1)}.json": (
        1,
        document(_COLUMNS, *[("Kenya", "2000", "3")] * 2, record_count=2.0),
    ),
    f"side_{run_stamp(1)}.json": (
        1,
        document(_COLUMNS, ("World", "1950", "12"), record_count=-1),
    ),
    f"twin_{run_stamp(1)}.json": (1, _VALID_DOCUMENT),
    f"page_{run_stamp(1)}.json": (1, _VALID_DOCUMENT),
    f"page_{run_stamp(2)}.json": (2, _VALID_DOCUMENT[:-9]),
    f"blank_{run_stamp(1)}.json": (1, document(_COLUMNS)),
    f"everything_{run_stamp(1)}.json": (1, document(["Code", "Year"], ("KEN", "2000"))),
    f"_{run_stamp(1)}.json": (1, _VALID_DOCUMENT),
    **{
        f"junk_{run_stamp(day)}.json": (1, body)
        for day, body in enumerate(
            [
                _VALID_DOCUMENT,
                "",
                "null",
                f"[{_VALID_DOCUMENT}]",
                f"{_VALID_DOCUMENT} trailing",
                f"{_VALID_DOCUMENT},{_VALID_DOCUMENT}",
                _VALID_DOCUMENT.replace('"', "'"),
                '{"columns": ["a"]}',
                '{"columns": [], "data": [{"a": "1"}]}',
                '{"columns": ["a", 1], "data": []}',
                '{"columns": ["a", null], "data": []}',
                '{"columns": ["a"], "data": [{"a": "1"}, null]}',
                '{"columns": ["a"], "data": [["1"]]}',
                '{"columns": "a", "data": []}',
            ],
            start=1,
        )
    },
}

_OBJECTS = [
    (f"bronze/malaria/a_{run_stamp(1)}.json", run_timestamp(1, 1), 10),
    (f"bronze/malaria/a_{run_stamp(2)}.json", run_timestamp(2, 62), 0),
    (f"bronze/malaria/a_{run_stamp(3)}.json", run_timestamp(2, 62), 30),
    (f"bronze/malaria/a_b_{run_stamp(1)}.json", run_timestamp(2, 2), 40),
    (f"bronze/malaria/a_b_{run_stamp(4)}.json", run_timestamp(4, 67.001), 50),
    (f"bronze/malaria/page_{run_stamp(1)}.json", run_timestamp(1, 8), 60),
    (f"bronze/malaria/PAGE_{run_stamp(2)}.json", run_timestamp(2, 20), 70),
    (f"bronze/malaria/second_{run_stamp(1)}.json.tmp", run_timestamp(1), 0),
    (f"backup/bronze/malaria/a_{run_stamp(1)}.json", run_timestamp(9), 80),
    ("b", run_timestamp(1), 1),
]

# Valid and malformed field values, combined at random to generate records.
_NAMES = [
    "Kenya",
    f"\tKenya{NBSP}",
    "kenya",
    "Kenia",
    "Keenya",
    "Kena",
    "World",
    "Mali",
    "Bali",
    "Dali",
    "",
    None,
    " ",
]
_CODES = ["KEN", " KEN", "ken", "Kenya", "", None, None, None]
_YEARS = [
    "2000",
    "2001",
    "2001.0",
    " 2002",
    "2003e0",
    "2005",
    "2001.5",
    "inf",
    "1e30",
    "n/a",
    None,
]
_VALUES = [
    "0",
    "-0",
    "5",
    "5.0",
    "+7.5",
    "-99",
    "inf",
    "-Infinity",
    "1e999",
    "NaN",
    "12f",
    "1,204",
    "１２",
    "",
    None,
]


def _generate_records(rng: random.Random) -> list[tuple]:
    def random_rows(count: int) -> list[tuple]:
        return [
            tuple(map(rng.choice, (_NAMES, _YEARS, _VALUES, _CODES)))
            for _ in range(count)
        ]

    base_rows = random_rows(60)
    chained_rows = [
        (f"Chain {link + offset}", "2000", "1", f"C{link}")
        for link in range(12)
        for offset in (0, 1)
    ]
    return [
        *make_snapshot_rows("a", 1, *base_rows),
        *make_snapshot_rows("a", 2, *reversed(base_rows)),
        *make_snapshot_rows("a", 3, *base_rows[:48]),
        *make_snapshot_rows("a", 4, ("Kenya", "n/a", "1")),
        *make_snapshot_rows("a", 5, *base_rows),
        *make_snapshot_rows("a_b", 2, *random_rows(50), ("Steady", "2001", "4")),
        *make_snapshot_rows(
            "a_b",
            5,
            *random_rows(50),
            ("Steady", "2001", "4.0"),
            ("Newcomer", "2024", "1"),
        ),
        *make_snapshot_rows(
            "côte d+1", 1, *random_rows(40), ("Vanishing", "2000", "1")
        ),
        *make_snapshot_rows("côte d+1", 5, ("Kenya", "2000", None)),
        *make_snapshot_rows(
            "second",
            3,
            *random_rows(30),
            ("𝔐ali", "2000", "1"),
            ("Malí", "2000", "1"),
            ("ali", "2000", "1"),
        ),
        *make_snapshot_rows("side", 1, ("World", "2000", "1", None)),
        *make_snapshot_rows("side", 2, ("World", "2000", "1", "")),
        *make_snapshot_rows("side", 3, (None, "2000", "1", "World")),
        *make_snapshot_rows("retired", 1, *chained_rows),
    ]


_PLACES = [
    ("Kenya", "KEN", "country", None, "AFRO"),
    ("Mali", None, "country", None, "AFRO"),
    ("Bali", None, "country", None, None),
    ("World", None, "country", None, "ALL"),
    *((f"Coast {number}", "CO", "province", "Kenya", "AFRO") for number in range(14)),
    ("Level 1", None, None, "Coast 0", "ALL"),
    *(
        (f"Level {depth}", None, "ward", f"Level {depth - 1}", "EMRO")
        for depth in range(2, 8)
    ),
    ("Orphan", None, "district", "Nowhere", "WPRO"),
    ("Selfish", None, "district", "Selfish", "WPRO"),
    ("Ward of Selfish", None, "ward", "Selfish", "WPRO"),
    *(
        (f"Ring {number}", None, "district", f"Ring {(number + 1) % 3}", "AMRO")
        for number in range(3)
    ),
    ("Below Ring", None, "village", "Ring 0", "AMRO"),
]


def _generate_series(rng: random.Random) -> list[tuple]:
    def random_value() -> float | None:
        edge_case = rng.choice([None, NAN, INF, -INF, -99.0, 0.0, 0.0, 4000.0])
        return edge_case if rng.random() < 0.2 else float(rng.randint(1, 12))

    names = [*(place[0] for place in _PLACES), "kenya", ""]
    rows = [
        (name, year, random_value())
        for name in names
        for year in range(2011, 2021)
        for _ in range(rng.choices([0, 1, 2, 3], [1, 14, 2, 1])[0])
    ]
    return [
        *rows,
        ("Lonely", rng.randint(1990, 1999), 3.0),
        *(("Gone", year, 0.0) for year in range(2012, 2019)),
    ]


_RNG = random.Random(7)

TABLES = {
    "feeds": _FEEDS,
    "fetches": _FETCHES,
    "feed_lines": _FEED_LINES,
    "envelopes": [
        (name, run_timestamp(day), body)
        for name, (day, body) in _ENVELOPE_BODIES.items()
    ],
    "bronze_objects": _OBJECTS,
    "bronze_records": _generate_records(_RNG),
    "deaths_series": _generate_series(_RNG),
    "death_rate_series": _generate_series(_RNG),
    "incidence_series": _generate_series(_RNG),
    "places": _PLACES,
    "aggregate_names": [("World",), ("Africa",)],
}
