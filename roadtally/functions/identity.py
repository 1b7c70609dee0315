"""Vehicle id validation and normalisation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, trim, when

# Placeholder id that a device sends until it is registered. Many devices share it at any time.
FACTORY_DEFAULT_ID = "VH-00000000"


def is_unregistered(vehicle_id: Column) -> Column:
    """Check whether the id is null, empty or the factory default."""
    return vehicle_id.isNull() | vehicle_id.isin("", FACTORY_DEFAULT_ID)


def canonical_vehicle_id() -> Column:
    """Return the normalised vehicle id, or null if it is unregistered.

    Takes the part before the first '|', trims surrounding spaces and uppercases ASCII letters.
    """
    base_id = trim(substring_index("vehicle_id", "|", 1))
    normalised_id = translate(base_id, ascii_lowercase, ascii_uppercase)
    return when(~is_unregistered(normalised_id), normalised_id)
