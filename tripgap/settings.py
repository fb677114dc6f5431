"""Business rules. Operators take these as arguments; the values here are the defaults."""

import tomllib
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple


@dataclass(frozen=True)
class CleaningRules:
    """Validation thresholds for trips. All ranges are inclusive."""

    max_duration_s: int = 10_800
    unknown_locations: tuple[int, ...] = (264, 265)
    whole_passengers: tuple[int, int] = (1, 8)
    distance_miles: tuple[float, float] = (0.1, 100.0)
    fare_usd: tuple[float, float] = (2.50, 500.0)
    total_usd: tuple[float, float] = (2.50, 500.0)


@dataclass(frozen=True)
class GapRules:
    """Minimum demand to report a cell, the balanced supply-to-demand ratio range, and the fare per unmet trip."""

    min_demand: int = 500
    balanced_from: float = 0.9
    balanced_to: float = 1.1
    fare_usd: float = 18.50


@dataclass(frozen=True)
class Periods:
    """Split by pickup date: train on [``train_from``, ``test_from``) and test on [``test_from``, ``test_until``)."""

    train_from: date = date(2023, 1, 1)
    test_from: date = date(2023, 12, 1)
    test_until: date = date(2024, 1, 1)

    def training_days(self) -> list[int]:
        """Count the occurrences of each weekday in the training period, starting with Monday."""
        weekdays = [
            (self.train_from + timedelta(n)).weekday()
            for n in range((self.test_from - self.train_from).days)
        ]
        return [weekdays.count(weekday) for weekday in range(7)]

    def month_earlier(self) -> "Periods":
        """Return a split testing on the previous month, or on the month's earlier days if ``test_from`` is mid-month."""
        return Periods(
            self.train_from,
            (self.test_from - timedelta(1)).replace(day=1),
            self.test_from,
        )


@dataclass(frozen=True)
class Rules:
    """All rules that can be configured without changing code."""

    cleaning: CleaningRules = CleaningRules()
    gap: GapRules = GapRules()
    periods: Periods = Periods()

    @classmethod
    def from_file(cls, path: str) -> "Rules":
        """Load rules from a TOML file with ``cleaning``, ``gap`` and ``periods`` tables. Omitted keys use defaults.

        Unknown keys raise ``ValueError`` so that typos are not silently ignored.
        """
        with open(path, "rb") as file:
            config = tomllib.load(file)
        rules = {}
        for section, values in config.items():
            defaults = getattr(cls(), section, None)
            if unknown_keys := [
                f"{section}.{name}" for name in values if not hasattr(defaults, name)
            ]:
                raise ValueError(
                    f"{path} sets unknown rules: {', '.join(unknown_keys)}."
                )
            overrides = {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
            rules[section] = replace(defaults, **overrides)
        return cls(**rules)


class BoundingBox(NamedTuple):
    """A bounding box in WGS84 degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


UNDERSUPPLIED = "UNDERSUPPLIED"
BALANCED = "BALANCED"
OVERSUPPLIED = "OVERSUPPLIED"
STATUSES = (UNDERSUPPLIED, BALANCED, OVERSUPPLIED)

CITY_BBOX = BoundingBox(west=-74.26, south=40.49, east=-73.70, north=40.92)

# H3 resolution of the analysis, and the expected cell count of a valid city grid at that resolution.
RESOLUTION = 8
GRID_CELL_RANGE = (900, 1_200)

# Downloads below these sizes are error pages or truncated files.
MIN_TRIP_FILE_BYTES = 10_000_000
MIN_ZONE_FILE_BYTES = 500_000

# Maximum walking distance from a transit hub.
WALK_RADIUS_M = 800.0

# OpenStreetMap `highway` tag values for roads that a taxi can drive on.
DRIVABLE_CLASSES = (
    "motorway",
    "trunk",
    "primary",
    "secondary",
    "tertiary",
    "motorway_link",
    "trunk_link",
    "primary_link",
    "secondary_link",
    "tertiary_link",
    "residential",
    "unclassified",
    "living_street",
)
