"""Two weeks of synthetic weather and egg counts with known patterns, for model training. Includes edge cases."""

import math
from datetime import timedelta
from random import Random

from tests.tables import at

FIRST_DAY = at("2025-03-23")
DAYS, CITIES, HENS_PER_CITY = 14, 32, 5


def make_fortnight_tables() -> dict[str, list[dict]]:
    rng, readings, entries = Random(9), [], []
    for city_idx in range(CITIES):
        city = f"Town {city_idx}"
        base_temp = [8, 14, 19, 24][city_idx % 4] + rng.uniform(-1, 1)
        for day in range(DAYS):
            mean_temp = base_temp + 2.5 * math.sin(day + city_idx)
            for hour in range(24):
                temp = (
                    mean_temp
                    + 6 * math.cos((hour - 15) * math.pi / 12)
                    + rng.gauss(0, 0.3)
                )
                reading = {
                    "city": city,
                    "observed_at": FIRST_DAY + timedelta(days=day, hours=hour),
                    "temperature_c": rng.choices(
                        [temp, temp + 12, None, math.nan], [97, 1, 1, 1]
                    )[0],
                    "humidity_pct": (
                        None
                        if city_idx == 0
                        else 90 - 1.5 * base_temp + rng.gauss(0, 5)
                    ),
                    "wind_speed_kmh": rng.choices(
                        [rng.uniform(0, 10 + city_idx), math.inf], [99, 1]
                    )[0],
                }
                readings += [reading] * rng.choices([0, 1, 2], [5, 90, 5])[0]
            lay_probability = 0.9 if 13 < mean_temp < 20 else 0.35
            for hen_idx in range(HENS_PER_CITY):
                entry = {
                    "hen_id": city_idx * HENS_PER_CITY + hen_idx,
                    "city": rng.choices([city, None], [99, 1])[0],
                    "lay_date": (FIRST_DAY + timedelta(days=day + 1)).date(),
                    "eggs": rng.choices(
                        [int(rng.random() < lay_probability), None, -1], [98, 1, 1]
                    )[0],
                }
                entries += [entry] * rng.choices([1, 2], [95, 5])[0]
    return {
        "stored_readings": [
            {"id": row_id, **reading} for row_id, reading in enumerate(readings)
        ],
        "egg_counts": [
            {"entry_id": entry_id, **entry} for entry_id, entry in enumerate(entries)
        ],
    }
