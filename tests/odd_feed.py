"""A small edge-case dataset. All locations, readings, malformed documents and access keys are synthetic.

The data is skewed, with one city accounting for about a third of each table. Many rows fall exactly on a boundary:
midnight, a threshold or the end of a range.
"""

import json
import math
from datetime import datetime, timedelta
from itertools import cycle
from random import Random

from tests.support import time_at, document
from tradewind.model import COUNTRIES, EAST_ASIA, SOUTHEAST_ASIA

HOT_KEY_CITY = ("Busy", "VN")
CITIES = [
    HOT_KEY_CITY,
    *[
        (name, "VN")
        for name in ("Hòa An", "Hòa An", "HOA  AN ", "hoa-an", "", " ", "𝔘" * 100)
    ],
    *[
        (name, "JP")
        for name in (
            "Busy",
            "月見町",
            'Port "A", East',
            "O'Hara\\",
            "İzumi",
            "izumi",
            "Ｚ",
            "𝒵",
        )
    ],
    *[(f"Town {i}", "TH") for i in range(12)],
    ("Abroad", "US"),
    ("Lower", "vn"),
    ("Nowhere", ""),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"<html>busy</html>",
    b"\xff\xfe\x00",
    document()[:-9],
    b"[" + document() + b"]",
    document() + b" trailing",
    document(name="x" * 101),
    document(country="y" * 101),
    document(name=None),
    document(name=12),
    document(country=None),
    document(humidity=70.0),
    document(humidity="55.5", wind="-1"),
    document(wind=1e30),
    document().replace(b"303.15", b"NaN"),
    document().replace(b"303.15", b'"Infinity"'),
    document().replace(b"303.15", b'"300.5"'),
    document(name="Quoted").replace(b"1751328000", b'"1751328000"'),
    document().replace(b"1751328000", b"1751328000000"),
    document().replace(b'{"country": "VN"}', b'"VN"'),
    document().replace(b'"name"', b'"Name"'),
]

_COUNTRY_NAMES = {country.code: country.name for country in COUNTRIES}
_TOPICS = {country.code: country.topic for country in COUNTRIES}
_EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(2038, 1, 19, 3, 14, 7),
]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -273.15,
    -90.0,
    60.0,
    0.0,
    100.0,
    120.0,
    999.9,
]
_EXTRA_FIELDS = [
    {},
    {
        "weather": [{"main": "Rain"}, {"id": 1}, {"main": "Mist"}],
        "rain": {"1h": 2},
        "timezone": -3600,
    },
    {
        "weather": [],
        "coord": {"lon": "east", "lat": 1.5},
        "clouds": {"all": 7.0},
        "timezone": "7",
    },
    {
        "weather": [None, "Rain", {"main": "Clear"}],
        "coord": [1, 2],
        "clouds": {"all": 40},
    },
    {"weather": "Rain", "rain": None, "notices": [[{"level": True}], []]},
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stored_rows = _make_stored_readings(rng)
    return {
        "country_regions": list(COUNTRIES),
        "city_catalog": _make_catalog(rng),
        "lookup_responses": _make_lookups(rng),
        "topic_messages": _make_messages(rng) + _make_loaded_messages(rng, stored_rows),
        "committed_offsets": _commits(),
        "weather_southeast": [
            row[1:] for row in stored_rows if row[0] == SOUTHEAST_ASIA
        ],
        "weather_east": [row[1:] for row in stored_rows if row[0] == EAST_ASIA],
        "supplied_readings": _make_supplied_readings(rng, stored_rows),
    }


def _maybe_replace(
    rng: Random, default: object, alternatives: list, probability: float = 0.05
) -> object:
    return rng.choice(alternatives) if rng.random() < probability else default


def _random_city(rng: Random) -> tuple[str, str]:
    return _maybe_replace(rng, HOT_KEY_CITY, CITIES, 2 / 3)


def _random_topic(rng: Random, code: str) -> str:
    return _maybe_replace(
        rng, _TOPICS.get(code, EAST_ASIA), [SOUTHEAST_ASIA, EAST_ASIA]
    )


def _random_measures(rng: Random, temperature: float) -> list[float | None]:
    base_values = temperature, float(rng.randint(30, 100)), rng.randint(0, 48) / 4
    return [_maybe_replace(rng, value, _EDGE_CASE_VALUES) for value in base_values]


def _make_catalog(rng: Random) -> list[tuple]:
    coords = {city: (rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2)) for city in CITIES}
    coords |= {
        ("Town 0", "TH"): (179.99, 5.0),
        ("Town 1", "TH"): (-180.0, 5.01),
        ("Town 2", "TH"): (-179.9, 5.02),
    }
    coords |= {
        ("Town 3", "TH"): (0.0, 90.0),
        ("Town 4", "TH"): (120.0, 89.95),
        ("Town 5", "TH"): (10.0, 100.0),
    }
    coords |= dict.fromkeys([("Ｚ", "JP"), ("𝒵", "JP"), ("Town 6", "TH")], (0.05, 0.05))
    cities = [*CITIES, *[_random_city(rng) for _ in range(20)]]
    entries = [
        (i // 2, *city, dict(zip(("lon", "lat"), coords[city])))
        for i, city in enumerate(cities)
    ]
    return entries + [
        (None, "Town 7", "TH", {"lon": 1.0, "lat": 1.0}),
        (90, "Town 8", "TH", {"lon": None, "lat": math.nan}),
        (91, None, "VN", None),
        (92, "Stateless", None, None),
        (93, "Padded", "VN ", None),
        (94, "Never asked", "KR", None),
        *[(95, "Unknown", "LA", None)] * 2,
    ]


def _make_lookups(rng: Random) -> list[tuple]:
    rows, requested_at = [], time_at(days=33)
    edge_case_bodies = [
        None,
        "",
        "{}",
        "null",
        " [1] ",
        "1 2",
        "<html>",
        '{"name": "Cut',
        '{"a": NaN}',
    ]
    for request_id in range(400):
        name, code = _random_city(rng)
        requested_at += timedelta(seconds=rng.choice([0, 0.5, 30, 60, 120]))
        body = _maybe_replace(
            rng,
            document(*_maybe_replace(rng, (name, code), CITIES)).decode(),
            edge_case_bodies,
            0.15,
        )
        status = _maybe_replace(
            rng, 200, [429, 429, 429, 404, 304, 399, 500, 599, 600, None], 0.6
        )
        error = _maybe_replace(
            rng, None, ["ReadTimeout: https://example.invalid/?appid=made-up", "", "42"]
        )
        elapsed_ms = _maybe_replace(rng, rng.randint(1, 900), [None])
        rows.append(
            (
                request_id,
                request_id // 130,
                f"{name},{code}",
                requested_at,
                elapsed_ms,
                status,
                body,
                error,
            )
        )
    not_found_rows = [
        (500 + sweep_id, sweep_id, "Unknown,LA", requested_at, 1, 404, "{}", None)
        for sweep_id in range(3)
    ]
    return [
        *rows,
        *not_found_rows,
        (600, 0, "no comma", requested_at, None, 200, "{}", None),
    ]


def _make_observation(
    rng: Random, name: str, code: str, current_time: datetime
) -> bytes:
    delay = _maybe_replace(
        rng, 0, [-601, -600, 3600, 3601, 14_400, 86_400, 200_000], 0.2
    )
    event_time = _maybe_replace(
        rng,
        current_time.replace(microsecond=0) - timedelta(seconds=delay),
        _EDGE_CASE_TIMES,
        0.01,
    )
    event_time = _maybe_replace(
        rng, event_time, [event_time.replace(minute=0, second=0)], 0.5
    )
    celsius = rng.choice([20.1, 27, 28.1, 31.99, 32, 34.99, 35, 36.1, 60, 60.01])
    fields = json.loads(
        document(
            name, code, event_time, celsius, rng.randint(0, 110), rng.randint(0, 24) / 2
        )
    )
    return json.dumps(rng.choice(_EXTRA_FIELDS) | fields).encode()


def _make_messages(rng: Random) -> list[tuple]:
    rows, current_time, offset, malformed_payloads = (
        [],
        time_at(days=26),
        100,
        cycle(MALFORMED_PAYLOADS),
    )
    for i in range(960):
        name, code = _random_city(rng)
        current_time += timedelta(
            seconds=_maybe_replace(
                rng, rng.choice([0, 0.25, 300]), [1800, 1800.5, 4000]
            )
        )
        offset += _maybe_replace(rng, 1, [2, 70_000], 0.01)
        value = (
            _make_observation(rng, name, code, current_time)
            if i % 20 or i < 400
            else next(malformed_payloads)
        )
        topic = _maybe_replace(rng, _random_topic(rng, code), ["East_Asia", "audit"])
        sent_at = current_time - timedelta(seconds=_maybe_replace(rng, 0, [90]))
        rows.append(
            (topic, _maybe_replace(rng, 0, [1, 2], 0.3), offset, sent_at, value)
        )
    duplicates = [
        (topic, 3, offset, sent_at, value)
        for topic, _, offset, sent_at, value in rng.sample(rows, 60)
    ]
    inactivity_boundary_rows = [
        (
            EAST_ASIA,
            4,
            offset,
            current_time - timedelta(seconds=idle_seconds),
            document(f"Silent for {idle_seconds} s"),
        )
        for offset, idle_seconds in enumerate([0, 86_400, 86_400.5, 100_000])
    ]
    return rows + duplicates + inactivity_boundary_rows


def _make_loaded_messages(rng: Random, stored_rows: list[tuple]) -> list[tuple]:
    """Build committed messages whose stored readings have an equal, higher or lower count, or are in another table."""
    sent_rows = rng.choices(stored_rows[:60], k=80)
    return [
        (SOUTHEAST_ASIA, 0, offset, time_at(days=25), document(*row[2:5]))
        for offset, row in enumerate(sent_rows)
    ]


def _commits() -> list[tuple]:
    """Build offset commits: one rewound, one expired, one past the log end, and some for other partitions and topics."""
    offsets_by_batch = {
        (SOUTHEAST_ASIA, 0): {1: 100, 2: 900, 3: 400},
        (SOUTHEAST_ASIA, 9): {2: 5, 3: 8},
        (EAST_ASIA, 0): {4: 1, 6: 2, 7: 3},
        (EAST_ASIA, 1): {7: 1 << 40},
        ("East_Asia", 0): {1: 200, 2: 200},
    }
    return [
        (
            *topic_partition,
            next_offset,
            batch_id,
            time_at(days=27, seconds=5 * batch_id**2),
        )
        for topic_partition, offsets in offsets_by_batch.items()
        for batch_id, next_offset in offsets.items()
    ]


def _make_stored_readings(rng: Random) -> list[tuple]:
    readings = []
    for name, code in CITIES:
        current_time = time_at(days=rng.choice([10, 10, 20]))
        temperature = 30.0
        while current_time < time_at(days=28, hours=3):
            temperature = _maybe_replace(
                rng, temperature, [18.0, 24.99, 25.0, 30.25, 35.0, 35.01, 38.5], 0.4
            )
            for _ in range(_maybe_replace(rng, 1, [2, 3], 0.1)):
                measures = _random_measures(rng, temperature)
                event_time = _maybe_replace(rng, current_time, _EDGE_CASE_TIMES, 0.005)
                readings.append(
                    (
                        _random_topic(rng, code),
                        name,
                        _COUNTRY_NAMES.get(code, code),
                        event_time,
                        *measures,
                    )
                )
            hours = (
                rng.choice([1 / 3600, 0.25, 0.5])
                if (name, code) == HOT_KEY_CITY
                else rng.choice([1, 2.5, 3, 6])
            )
            current_time += timedelta(
                hours=_maybe_replace(rng, hours, [8, 12, 12.5, 24, 50], hours / 50)
            )
    rng.shuffle(readings)
    return [
        (topic, 2 * i - 5, *reading) for i, (topic, *reading) in enumerate(readings)
    ]


def _make_supplied_readings(rng: Random, stored_rows: list[tuple]) -> list[tuple]:
    rows = []
    for entry_id, (topic, _, name, country, event_time, *_) in enumerate(
        rng.choices(stored_rows[:200], k=400), -20
    ):
        time_shift = timedelta(
            seconds=_maybe_replace(
                rng, 0, [-5401, -5400, 1800, 4500, 5400, 86_400], 0.5
            )
        )
        rows.append(
            (
                3 * entry_id,
                _maybe_replace(rng, topic, [None, "East_Asia", EAST_ASIA]),
                _maybe_replace(rng, name, [None, f" {name}", "x" * 101]),
                _maybe_replace(rng, country, [None, "y" * 101]),
                _maybe_replace(rng, event_time + time_shift, [None]),
                *_random_measures(rng, rng.randint(60, 160) / 4),
            )
        )
    return rows
