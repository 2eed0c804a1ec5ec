"""Small edge-case tables for the tests. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta

HOTSPOT_POINT = "(-73.823417,40.586254)"

INVALID_POINTS = [
    *(
        None,
        "",
        "()",
        "(1)",
        "(1,)",
        "(a,b)",
        "(NaN,1)",
        "(1,Infinity)",
        "(181,0)",
        "(0,-90.1)",
        "(1e999,0)",
    ),
    *(
        "(1d,2)",
        "(0x1p2,2)",
        "(\t1,2)",
        "(1,2\n)",
        "(1 2)",
        "(1_0,2)",
        "(١,2)",
        "(.,2)",
        "(1e,2)",
        "9" * 5000 + "x,1",
    ),
]
EDGE_CASE_POINTS = {
    "(0,0)": (0.0, 0.0),
    "(-0.0,-0)": (0.0, 0.0),
    "-73.985,40.80": (-73.985, 40.8),
    " ( -73.93 , 40.91 ) ": (-73.93, 40.91),
    "(-7.41E+01,+4.07e1,junk)": (-74.1, 40.7),
    "((-74.)5,40.5))": (-74.5, 40.5),
    "(-73.695,40.909)": (-73.695, 40.909),
    "(.5,1.)": (0.5, 1.0),
    "(180,-90)": (180.0, -90.0),
    "(40.7,-74.1)": (40.7, -74.1),
}
INVALID_TIMES = [
    *(
        None,
        "",
        "junk",
        "2012-01-15",
        "2012-01-15 18:04",
        "2012-01-15T18:04:09",
        "2012-01-15 18:04:09Z",
    ),
    *(
        "2011-02-29 08:00:00",
        "2012-01-15 24:00:00",
        "2012-01-15 23:59:60",
        "0000-01-01 00:00:00",
    ),
    *(
        "12-01-15 18:04:09",
        "2012-01-15  18:04:09",
        "2012-01-15 18:04:09.",
        "2012-01-15 18:04:09\n",
    ),
]
EDGE_CASE_TIMES = {
    "2012-1-5 8:0:0": datetime(2012, 1, 5, 8),
    " 2012-01-31 12:30:59.999 ": datetime(2012, 1, 31, 12, 30, 59),
    "2012-02-29 23:59:59": datetime(2012, 2, 29, 23, 59, 59),
    "2012-03-01 00:00:00": datetime(2012, 3, 1),
    "2012-03-11 02:30:00": datetime(2012, 3, 11, 2, 30),
    "2008-12-31 23:59:59": datetime(2008, 12, 31, 23, 59, 59),
    "1582-10-10 10:00:00": datetime(1582, 10, 10, 10),
    "0001-01-01 00:00:00": datetime(1, 1, 1),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
}
INVALID_RECTANGLES = [
    None,
    "",
    "0,0,1",
    "0,0,x,1",
    "0,0,NaN,1",
    "0,0,181,1",
    "0,91,1,1",
    "(0,0,1,1)",
    "0 0 1 1",
]
EDGE_CASE_RECTANGLES = [
    "-73.823417,40.586254,-73.823417,40.586254",
    "-73.83,40.58,-73.82,40.59",
    "-73.83,40.58,-73.82,40.59",
    "-73.82,40.59,-73.83,40.58",
    ' -74.10 , 40.72 , -74.14 , 40.68 ,"quay" é ',
    "-74.10,40.70,-74.09,40.71",
    "-74.5,40.7,-73.7,40.7",
    "-73.9,40.6,0,0",
    "-180,-90,180,-89",
    "10,10,11,11",
]

_START_TIME = datetime(2012, 1, 1)
_DISTRICTS = [
    (-74.12, 40.70, 0.01),
    (-74.10, 40.70, 0.0004),
    (-74.495, 40.505, 0.006),
    (-73.70, 40.90, 0.002),
]


def make_trip_line(point: str | None, time: str | None = "2012-01-15 18:00:00") -> str:
    return f"V;{time or ''};;1;2.5;{point or ''};1;;CASH;5.00;0.00"


def make_edge_case_trips(count: int = 1500) -> list[dict]:
    """Generate skewed trips: a third share a pickup point and a third a cab; many are malformed, duplicated or corrected."""
    rng = random.Random(1)
    trips = [_random_trip(rng, trip_id) for trip_id in range(-5, count)]
    trips += [
        {**_random_trip(rng, count + n), "pickup_point": text}
        for n, text in enumerate([*INVALID_POINTS, *EDGE_CASE_POINTS])
    ]
    trips += [
        {**_random_trip(rng, 2**40 + n), "pickup_time": text}
        for n, text in enumerate([*INVALID_TIMES, *EDGE_CASE_TIMES])
    ]
    fixed_fields = {"cab_id": 99, "pickup_time": "2012-02-01 00:00:00"}
    trips += [
        {
            **_random_trip(rng, 2**41 + n),
            **fixed_fields,
            "pickup_point": ["(0,0)", "-0.0,0"][n % 2],
        }
        for n in range(300)
    ]
    corrections = [
        {
            **_random_trip(rng, trip["trip_id"]),
            "received_at": trip["received_at"] + timedelta(days=rng.randint(1, 40)),
        }
        for trip in rng.sample(trips, 200)
    ]
    trips += corrections + rng.sample(trips, 100) + [trips[7]] * 60
    rng.shuffle(trips)
    return trips


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(2)
    rectangles = INVALID_RECTANGLES + EDGE_CASE_RECTANGLES
    adjacent_rectangles = [
        f"{-74.2 + n / 1e4:.4f},40.65,{-74.2 + (n + 1) / 1e4:.4f},40.6501"
        for n in range(40)
    ]
    geofences = (
        rectangles
        + adjacent_rectangles
        + [_random_rectangle(rng, 10 ** rng.uniform(-4.5, -2.5)) for _ in range(200)]
    )
    geofences += [EDGE_CASE_RECTANGLES[1]] * 120
    rng.shuffle(geofences)
    file_names = ["january.csv", "resent for analysis.csv", "50% [draft]+é.csv"]
    lines = [
        make_trip_line(_random_point_string(rng), _random_time_string(rng)).replace(
            "\n", " x"
        )
        for _ in range(600)
    ]
    lines += [
        None,
        "",
        " ",
        "V",
        ";;;;;",
        "V;2012-01-01 00:00:00;;;;" + HOTSPOT_POINT,
        make_trip_line(HOTSPOT_POINT) + ";" * 30_000,
    ] * 3
    lines += [
        '"' + make_trip_line(HOTSPOT_POINT),
        make_trip_line(HOTSPOT_POINT).replace(";", ","),
        "#" + make_trip_line(HOTSPOT_POINT),
    ]
    return {
        "trips": make_edge_case_trips(),
        "trip_lines": [
            (line_id, rng.choice(file_names), line)
            for line_id, line in enumerate(lines)
        ]
        + [(-1, "blank", None)],
        "zones": [
            (text,)
            for text in rectangles + [_random_rectangle(rng, 0.02) for _ in range(40)]
        ],
        "geofences": [
            (fence_id, text, _random_time_bound(rng), _random_time_bound(rng))
            for fence_id, text in enumerate(geofences)
        ],
        "stands": [
            (n, None, text)
            for n, text in enumerate(
                [
                    HOTSPOT_POINT,
                    None,
                    HOTSPOT_POINT,
                    *(_random_point_string(rng) for _ in range(80)),
                ]
            )
        ],
        "analysis_tasks": [
            (1, "out/a", "HotZoneAnalysis", [file_names[2], "zones.tsv"]),
            (2, "out/b", "hotcellanalysis", ["zones.tsv"]),
            (3, "out/a", "hotcellanalysis", [file_names[1]]),
            (4, "out/c", "hotzoneanalysis", [file_names[0], None]),
            (5, "out/a", "hotcellanalysis", ["blank"]),
            (6, "out/c", "hotcellanalysis", [file_names[0]]),
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return _START_TIME + timedelta(minutes=10 * rng.randrange(75 * 24 * 6))


def _random_time_bound(rng: random.Random) -> datetime | None:
    return rng.choice(
        [
            None,
            _random_timestamp(rng),
            _random_timestamp(rng) + timedelta(milliseconds=500),
        ]
    )


def _random_position(rng: random.Random) -> tuple[float, float]:
    lon, lat, stddev = rng.choice(_DISTRICTS)
    return rng.gauss(lon, stddev), rng.gauss(lat, stddev)


def _random_point_string(rng: random.Random) -> str | None:
    lon, lat = _random_position(rng)
    candidates = [
        HOTSPOT_POINT,
        f"({lon:.6f},{lat:.6f})",
        f"({lon:.2f},{lat:.2f})",
        rng.choice([*INVALID_POINTS, *EDGE_CASE_POINTS]),
    ]
    return rng.choices(candidates, [33, 55, 6, 6])[0]


def _random_time_string(rng: random.Random) -> str | None:
    return (
        str(_random_timestamp(rng))
        if rng.random() < 0.94
        else rng.choice([*INVALID_TIMES, *EDGE_CASE_TIMES])
    )


def _random_rectangle(rng: random.Random, size: float) -> str:
    lon, lat = _random_position(rng)
    return f"{lon:.6f},{lat:.6f},{lon + rng.uniform(-size, size):.6f},{lat + rng.uniform(-size, size):.6f}"


def _random_trip(rng: random.Random, trip_id: int) -> dict:
    return {
        "trip_id": trip_id,
        "cab_id": rng.choice([1, 1, 2, 3, 4, None]),
        "pickup_time": _random_time_string(rng),
        "dropoff_time": _random_time_string(rng),
        "passenger_count": rng.choice([1, 1, 2, 9, 0, -1, 255, None]),
        "pickup_point": _random_point_string(rng),
        "dropoff_point": _random_point_string(rng),
        "fare_cents": rng.choice([500, 1250, -300, 2**31 - 1, None]),
        "received_at": _random_timestamp(rng),
    }
