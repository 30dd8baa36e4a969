"""Weather labels used by the storm reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition descriptions that count as a storm, matched exactly (case and spaces count).
STORM_DESCRIPTIONS = ("very heavy rain", "heavy intensity rain", "moderate rain")


def is_storm(description, labels: Sequence[str] = STORM_DESCRIPTIONS) -> Column:
    """True for an exact storm label, false otherwise (a null description is not a storm)."""
    col = F.col(description) if isinstance(description, str) else description
    return F.coalesce(col.isin(list(labels)), F.lit(False))
