"""The report catalogue: step names of a report batch mapped to the reports they run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from roadlens.plans import reports as Q


class PreparedTables:
    """The inputs reports read: units and charges without exact copies, persons as stored."""

    def __init__(self, units: DataFrame, persons: DataFrame, charges: DataFrame,
                 damages: DataFrame):
        self.units = units
        self.persons = persons
        self.charges = charges
        self.damages = damages

    @classmethod
    def from_crash_tables(cls, tables) -> "PreparedTables":
        return cls(tables.units, tables.persons, tables.charges, tables.damages)


# Step name of each report in a batch, in report order.
REPORTS: dict[str, Callable[[PreparedTables], DataFrame]] = {
    "Analysis_1": lambda t: Q.crashes_with_male_deaths(t.persons),
    "Analysis_2": lambda t: Q.motorcycle_units(t.units),
    "Analysis_3": lambda t: Q.top_makes_fatal_no_airbag(t.units, t.persons),
    "Analysis_4": lambda t: Q.licensed_hit_and_run(t.units, t.persons),
    "Analysis_5": lambda t: Q.top_state_non_female(t.persons),
    "Analysis_6": lambda t: Q.makes_by_casualty_rank(t.units),
    "Analysis_7": lambda t: Q.top_ethnicity_per_body_style(t.units, t.persons),
    "Analysis_8": lambda t: Q.top_zips_alcohol(t.units, t.persons),
    "Analysis_9": lambda t: Q.insured_severe_no_property_damage(t.units, t.damages),
    "Analysis_10": lambda t: Q.top_makes_speeding(t.units, t.persons, t.charges),
}

# Report order used by the notebook entry point (1 to 10).
REPORT_ORDER = tuple(REPORTS)
