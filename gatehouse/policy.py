"""Code lists and thresholds used by the quality gates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

# Default code lists: the towns, flat types and flat models of Singapore public housing.
TOWNS = (
    "ANG MO KIO",
    "BEDOK",
    "BISHAN",
    "BUKIT BATOK",
    "BUKIT MERAH",
    "BUKIT PANJANG",
    "BUKIT TIMAH",
    "CENTRAL AREA",
    "CHOA CHU KANG",
    "CLEMENTI",
    "GEYLANG",
    "HOUGANG",
    "JURONG EAST",
    "JURONG WEST",
    "KALLANG/WHAMPOA",
    "MARINE PARADE",
    "PASIR RIS",
    "PUNGGOL",
    "QUEENSTOWN",
    "SEMBAWANG",
    "SENGKANG",
    "SERANGOON",
    "TAMPINES",
    "TOA PAYOH",
    "WOODLANDS",
    "YISHUN",
)
FLAT_TYPES = (
    "1 ROOM",
    "2 ROOM",
    "3 ROOM",
    "4 ROOM",
    "5 ROOM",
    "EXECUTIVE",
    "MULTI GENERATION",
    "MULTI-GENERATION",
)
FLAT_MODELS = (
    "2-ROOM",
    "3GEN",
    "ADJOINED FLAT",
    "APARTMENT",
    "DBSS",
    "IMPROVED",
    "IMPROVED-MAISONETTE",
    "MAISONETTE",
    "MODEL A",
    "MODEL A-MAISONETTE",
    "MODEL A2",
    "MULTI GENERATION",
    "NEW GENERATION",
    "PREMIUM APARTMENT",
    "PREMIUM APARTMENT LOFT",
    "PREMIUM MAISONETTE",
    "SIMPLIFIED",
    "STANDARD",
    "TERRACE",
    "TYPE S1",
    "TYPE S2",
)


@dataclass(frozen=True)
class Policy:
    """Validation settings for sales records.

    Attributes:
        towns, flat_types, flat_models: The allowed values, in upper case.
        first_day, last_day: The reporting period, inclusive.
        lease_years: The length of a new lease.
        min_area, max_area: The valid floor area range in square metres, inclusive.
        price_floor: The exclusive lower bound for valid prices.
        max_deviations: The maximum absolute z-score of a price within its peer group.
    """

    towns: Sequence[str] = TOWNS
    flat_types: Sequence[str] = FLAT_TYPES
    flat_models: Sequence[str] = FLAT_MODELS
    first_day: date = date(2012, 1, 1)
    last_day: date = date(2016, 12, 31)
    lease_years: int = 99
    min_area: float = 20.0
    max_area: float = 400.0
    price_floor: float = 10_000.0
    max_deviations: float = 3.0

    @property
    def code_lists(self) -> dict[str, Sequence[str]]:
        """The allowed values, keyed by column name."""
        return {
            "town": self.towns,
            "flat_type": self.flat_types,
            "flat_model": self.flat_models,
        }

    @property
    def month_count(self) -> int:
        """The number of calendar months in the reporting period, including partial months."""
        return (
            (self.last_day.year - self.first_day.year) * 12
            + self.last_day.month
            - self.first_day.month
            + 1
        )


DEFAULT_POLICY = Policy()
