"""Fleet size bands based on card count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, as_column, first_match


@dataclass(frozen=True)
class Bands:
    """Contiguous bands in ascending order, each defined by a label and an inclusive lower bound."""

    least: dict[str, int]
    fallback: str

    @property
    def labels(self) -> list[str]:
        return [*self.least, self.fallback]

    def label(self, size: ColumnOrName) -> Column:
        """Return the band label for ``size``, or the fallback if it is null or below the first band."""
        size = as_column(size)
        rules = [
            (size >= lower_bound, label)
            for label, lower_bound in reversed(self.least.items())
        ]
        return first_match(rules, self.fallback)

    def position(self, label: ColumnOrName) -> Column:
        """Return the 1-based position of a label in report order."""
        return F.array_position(F.lit(self.labels), as_column(label)).cast("int")


# Segments used to plan retention campaigns.
FLEET_SEGMENTS = Bands(
    {"Micro & Small": 1, "Mid Market": 10, "Enterprise": 251}, "Unknown"
)

# Card count ranges used in churn reports.
CARD_RANGES = Bands(
    {
        "1": 1,
        "2": 2,
        "3-4": 3,
        "5-9": 5,
        "10-25": 10,
        "26-50": 26,
        "51-250": 51,
        "251-1000": 251,
        "1000+": 1001,
    },
    "Null cards",
)

# Coarser bands for management summaries; each rolls up consecutive card ranges.
SIZE_SEGMENTS = Bands(
    {"Micro": 1, "Small": 5, "Medium": 26, "Large": 251}, "Null/Other"
)
