"""Malaria panel presets: feeds, measures, features and built-in lookups."""

from dataclasses import dataclass

# Key prefix of the JSON snapshots in the raw store.
RAW_STORE_PREFIX = "bronze/malaria/"


@dataclass(frozen=True)
class Feed:
    """A published CSV feed, whose raw `measure_column` is cleaned into `measure`."""

    dataset_name: str
    measure_column: str
    measure: str

    @property
    def bronze_prefix(self) -> str:
        return f"{RAW_STORE_PREFIX}{self.dataset_name}_"


@dataclass(frozen=True)
class PanelSpec:
    """Configuration of a panel's measures and the features derived from each."""

    measures: tuple[str, ...]
    """All measures, in the order used to break ties between rows with the same entity and period."""
    lagged: tuple[str, ...]
    """Measures with `depth` lag features."""
    trended: tuple[str, ...]
    """Lagged measures that also have trailing mean and percent change features."""
    target: str
    """The trended measure for which a decrease counts as an improvement."""
    entity: str = "country"
    period: str = "year"
    depth: int = 3

    def __post_init__(self) -> None:
        if (
            not {self.target}
            <= set(self.trended)
            <= set(self.lagged)
            <= set(self.measures)
        ):
            raise ValueError(
                "The target must be trended, trended measures lagged, and lagged ones measures"
            )
        if self.depth < 1:
            raise ValueError("A panel needs at least one lag")


DEATHS = "deaths"
DEATH_RATE = "death_rate_per_100k"
INCIDENCE = "incidence_per_1000"

MALARIA = PanelSpec(
    measures=(DEATHS, DEATH_RATE, INCIDENCE),
    lagged=(DEATH_RATE, DEATHS, INCIDENCE),
    trended=(DEATH_RATE, DEATHS),
    target=DEATH_RATE,
)

# The three global feeds, with the publisher's value column names.
WORLD_FEEDS = (
    Feed(
        "malaria_deaths_who",
        "death_count__age_group_allages__sex_both_sexes__cause_malaria",
        DEATHS,
    ),
    Feed(
        "malaria_death_rate",
        "death_rate100k__age_group_allages__sex_both_sexes__cause_malaria",
        DEATH_RATE,
    ),
    Feed("malaria_incidence", "sh_mlr_incd_p3", INCIDENCE),
)

# Entity names that represent groups of countries.
AGGREGATE_NAMES = (
    "World",
    "Africa",
    "Asia",
    "Europe",
    "Americas",
    "North America",
    "South America",
    "Oceania",
    "Sub-Saharan Africa",
    "South Asia",
    "East Asia & Pacific",
    "High-income countries",
    "Low-income countries",
    "Lower-middle-income countries",
    "Upper-middle-income countries",
)

# The high-burden countries of each WHO region.
REGION_MEMBERS = {
    "AFRO": ("Nigeria", "Kenya", "Tanzania", "Uganda", "Ghana", "Mozambique"),
    "SEARO": ("India", "Bangladesh", "Myanmar", "Indonesia", "Thailand"),
    "AMRO": ("Brazil", "Colombia", "Venezuela"),
    "WPRO": ("Papua New Guinea", "Solomon Islands"),
    "EMRO": ("Sudan", "Somalia", "Yemen"),
}

# Default region for names missing from the lookup.
OTHER_REGION = "OTHER"
