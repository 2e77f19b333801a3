"""Small edge-case input tables, far dirtier than real data. All names, responses and malformed strings are synthetic.

Every table is skewed, with a third of its rows in one city. Coordinates cluster around that city, a pole and the
antimeridian. The dates span a daylight saving transition in the test session's time zone.
"""

import json
import random
import unicodedata

from tests.support import INF, NAN, day, utc_timestamp

HOT_CITY = "Sprawl"
CITY_NAMES = [
    *(f"Town {number}" for number in range(12)),
    "Évora",
    unicodedata.normalize("NFD", "Évora"),
    " évora ",
    'Quo"te\\d',
    "Line\nbreak",
    "市😀",
    "￮",
    "all",
    "",
    "  ",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30T10:00",
    "2026-03-02T24:00",
    "2026-03-02T10:00:60",
    "2026-03-02T10:00+18:01",
    "2026-03-02 10:00",
    " 2026-03-02T10:00",
    "2026-03-02T10:00\n",
    "2026-03-02",
    "1969-12-31T23:30",
    "2026-03-08T02:30",
    "2026-03-03T00:00:00.1234567-18:00",
]
CENTRES = [(0.0, 0.0), (48.1, 11.5), (89.9, 20.0), (-16.5, 179.9), (-16.5, -179.9)]
EDGE_CASE_COORDINATES = [
    (None, 3.0),
    (NAN, NAN),
    (1.0, INF),
    (91.0, 0.0),
    (0.0, 200.0),
    (90.0, 180.0),
    (-0.0, -0.00004),
]
MALFORMED_JSON = [
    "",
    "null",
    "{",
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    "[1] ]",
    '[{"a": 1}, {"b"',
    "{'a': 1}",
    "<p>no</p>",
]
EDGE_CASE_JSON_VALUES = [None, "12.5", "n/a", True, 7, [1.5], {"deep": {"er": 1}}]
DAYS = [1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13]
WINDLESS_DAY, STUCK_DAY, WEATHERLESS_DAY = 3, 7, 9


class _DataGenerator(random.Random):
    def sometimes(self, edge_cases: list, default, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def name(self) -> str | None:
        return self.sometimes([HOT_CITY], self.choice(CITY_NAMES), 1 / 3)

    def measure(self, low: float, high: float) -> float | None:
        return self.sometimes(
            [None, NAN, INF, -INF, 0.0, -0.5], round(self.uniform(low, high), 1)
        )

    def position(self) -> tuple:
        lat, lon = self.choice(CENTRES)
        lat = min(lat + self.uniform(-0.6, 0.6), 90.0)
        lon = (lon + self.uniform(-0.6, 0.6) + 180) % 360 - 180
        return self.sometimes(EDGE_CASE_COORDINATES, (round(lat, 1), round(lon, 1)))

    def time_text(self, day_num: int) -> str | None:
        timestamp = utc_timestamp(
            day_num + self.sometimes([-3, -1, 1], 0), self.randrange(96) / 4
        )
        suffix = self.sometimes([":30", ":07.25", "Z", "+05:30", ":00-08:00"], "", 0.2)
        return self.sometimes(
            EDGE_CASE_TIMESTAMPS, f"{timestamp:%Y-%m-%dT%H:%M}{suffix}"
        )

    def receipt(self, day_num: int) -> dict:
        lat, lon = self.position()
        fetched_at = utc_timestamp(day_num, self.randrange(3))
        return dict(
            ds=day(day_num),
            fetched_at=fetched_at,
            city_name=self.name(),
            latitude=lat,
            longitude=lon,
        )

    def with_ids(self, id_column: str, rows: list[dict], copies: int = 0) -> list[dict]:
        ids = self.sample(range(-len(rows), len(rows)), len(rows))
        rows = [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]
        return rows + self.choices(rows, k=copies)

    def payload(self, feed: str, day_num: int) -> dict:
        def generate_value(low: float, high: float):
            return self.sometimes(
                EDGE_CASE_JSON_VALUES, round(self.uniform(low, high), 1)
            )

        if feed == "air":
            reading_key = "current"
            reading = {"pm2_5": generate_value(0, 80), "pm10": generate_value(0, 120)}
        else:
            wind = None if day_num == WINDLESS_DAY else generate_value(0, 40)
            reading_key = "current_weather"
            reading = {"temperature": generate_value(-5, 35), "windspeed": wind}
        reading["time"] = self.sometimes(EDGE_CASE_JSON_VALUES, self.time_text(day_num))
        fields = {
            "latitude": generate_value(-90, 90),
            "longitude": generate_value(-180, 180),
        }
        fields[reading_key] = self.sometimes(EDGE_CASE_JSON_VALUES, reading)
        extra_fields = [
            {"city_name": "Own"},
            {"meta": {"city_name": "Inner", "a.b": 20.0}},
            {"Zeta": 'q"}\\,', "é": []},
        ]
        fields |= self.sometimes(extra_fields, {}, 0.4)
        return {key: value for key, value in fields.items() if self.random() > 0.05}

    def dump(self, value) -> str:
        text = json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.sometimes([*MALFORMED_JSON, "[]", "{}", " { } "], text, 0.15)


def _generate_sites(gen: _DataGenerator) -> list[dict]:
    coordinates = [gen.position() for _ in range(100)] + EDGE_CASE_COORDINATES
    return [
        dict(site_id=site_id, name=gen.name(), lat=lat, lon=lon)
        for site_id, (lat, lon) in enumerate(coordinates)
    ]


def _generate_responses(gen: _DataGenerator) -> list[dict]:
    rows = []
    for _ in range(900):
        day_num = gen.choice(DAYS[:4])
        feed = gen.sometimes(["pollen"], gen.choice(["air", "weather"]), 0.02)
        status = (
            503
            if (day_num, feed) == (4, "weather")
            else gen.sometimes([None, 204, 429, 500], 200)
        )
        site_id = gen.sometimes([5], gen.randrange(115), 1 / 3)
        body = gen.sometimes([None], gen.dump(gen.payload(feed, day_num)), 0.02)
        rows.append(
            dict(
                gen.receipt(day_num),
                feed=feed,
                site_id=site_id,
                status=status,
                body=body,
            )
        )
    return gen.with_ids("response_id", rows)


def _generate_raw_files(gen: _DataGenerator) -> list[dict]:
    rows = []
    for file_index in range(120):
        day_num, feed = gen.choice(DAYS[:4]), gen.choice(["air", "weather"])
        flat = [
            {"city_name": gen.name(), "value": 1.5, "pm10": gen.choice([4, "4"])}
            for _ in range(3)
        ]
        nested = [
            {**gen.payload(feed, day_num), "city_name": gen.sometimes([3], gen.name())}
            for _ in range(8)
        ]
        items = gen.sometimes(
            [flat, flat + nested, flat + [{"current": None}]], nested, 0.3
        )
        items = items + gen.sometimes(
            [[None, 4, "text", [items[0]]], [items[0]]], [], 0.3
        )
        partition_dir = gen.sometimes(
            ["latest", "2026-04-31", "2026-3-2", f"{day(day_num)}/extra"],
            str(day(day_num)),
        )
        dataset = gen.sometimes(
            ["other/thing"],
            "environment/air" if feed == "air" else "weather/meteo",
            0.05,
        )
        suffix = gen.sometimes([".json.tmp", ".JSON", ".json\n"], ".json")
        path = f"data/raw/{dataset}/{gen.choice(['', 'ds='])}{partition_dir}/part {file_index}{suffix}"
        content = (
            "[]"
            if (day_num, feed) == (4, "weather")
            else gen.dump(gen.sample(items, len(items)))
        )
        rows.append(dict(path=path, written_at=utc_timestamp(day_num), content=content))
    return rows


def _generate_air(gen: _DataGenerator) -> list[dict]:
    rows = []
    for day_num in gen.choices(DAYS, k=900):
        reading = dict(
            pm2_5=gen.measure(0, 70),
            pm10=gen.measure(0, 120),
            time=gen.time_text(day_num),
        )
        rows.append(
            dict(gen.receipt(day_num), current=gen.sometimes([None], reading, 0.03))
        )
    revised = [
        dict(
            row,
            ds=day(gen.choice(DAYS)),
            current=dict(row["current"], pm2_5=gen.measure(0, 70)),
        )
        for row in gen.sample(rows, 80)
        if row["current"]
    ]
    return gen.with_ids("air_id", rows + revised, copies=120)


def _generate_weather(gen: _DataGenerator) -> list[dict]:
    rows = []
    for day_num in gen.choices(
        [day_num for day_num in [*DAYS, 15] if day_num != WEATHERLESS_DAY], k=700
    ):
        reading = dict(
            temperature=0.1 if day_num == STUCK_DAY else gen.measure(-5, 35),
            windspeed=None if day_num == WINDLESS_DAY else gen.measure(0, 50),
            precipitation=gen.sometimes([0.0], gen.measure(0, 6), 0.6),
            time=gen.time_text(day_num),
        )
        rows.append(
            dict(
                gen.receipt(day_num),
                current_weather=gen.sometimes([None], reading, 0.03),
            )
        )
    return gen.with_ids("weather_id", rows, copies=90)


def _generate_forecasts(gen: _DataGenerator) -> list[dict]:
    def generate_array(generate_element) -> list | None:
        return gen.sometimes(
            [None, []], [generate_element() for _ in range(gen.randrange(5, 9))]
        )

    rows = []
    for _ in range(60):
        hourly = {
            name: generate_array(lambda: gen.measure(0, 30))
            for name in ("temperature", "windspeed", "precipitation")
        }
        hourly["time"] = generate_array(lambda: gen.time_text(8))
        offset = gen.choice([None, 0, 19_800, -28_800])
        metadata = gen.receipt(gen.choice([7, 8]))
        rows.append(
            dict(
                metadata,
                utc_offset_seconds=offset,
                hourly=gen.sometimes([None], hourly),
            )
        )
    return gen.with_ids("forecast_id", rows, copies=10)


def _generate_archive(gen: _DataGenerator) -> list[dict]:
    rows = []
    for day_num in gen.choices([-20, -19, -13, -12, -6, -5, 8], k=600):
        row = dict(
            gen.receipt(day_num),
            city_name=gen.name() or "Nameless",
            written_at=utc_timestamp(
                day_num + gen.sometimes([2, 9], 1, 0.4 * (day_num % 2))
            ),
            value=gen.measure(0, 70),
            pm10=gen.measure(0, 120),
            timestamp_utc=gen.sometimes(
                [None, utc_timestamp(day_num, 2.5001)],
                utc_timestamp(day_num, gen.randrange(8)),
            ),
            temperature=gen.measure(-5, 35),
            windspeed=gen.sometimes([3.5e38], gen.measure(0, 50), 0.01),
            weather_time=gen.time_text(day_num),
            prediction=gen.sometimes(
                [0.0, 1.005, 2.675, -0.125, NAN, 20.0, 20.0, 20.0],
                gen.uniform(0, 60),
                0.5,
            ),
        )
        rows.append(dict(row, temperature=0.1) if row["city_name"] == "Town 1" else row)
    return gen.with_ids("row_id", rows + gen.choices(rows, k=80))


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    gen = _DataGenerator(seed)
    return {
        "sites": _generate_sites(gen),
        "feed_responses": _generate_responses(gen),
        "raw_files": _generate_raw_files(gen),
        "raw_air": _generate_air(gen),
        "raw_weather": _generate_weather(gen),
        "raw_forecasts": _generate_forecasts(gen),
        "scored_archive": _generate_archive(gen),
    }
