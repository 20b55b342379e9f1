"""Option types and defaults shared by the commands."""

from collections.abc import Sequence

from docketry.schema import DEFAULT_YEAR

Years = Sequence[str]
DEFAULT_YEARS: Years = (DEFAULT_YEAR,)
ALL_YEARS: Years = ("all",)

# Longer values are truncated in console output.
CELL_WIDTH = 80


def resolve_years(years: Years | str) -> list[str] | None:
    """Convert `years` to the form the readers expect: a list, or None for all years."""
    year_list = [years] if isinstance(years, str) else list(years)
    return None if "all" in year_list else year_list
