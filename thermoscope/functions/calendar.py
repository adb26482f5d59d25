"""Season and month-name lookups used by the dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by month: December, January and February are winter of the
# same calendar year.
WINTER, SPRING, SUMMER, AUTUMN = "Hiver", "Printemps", "Ete", "Automne"
SEASONS = (WINTER, SPRING, SUMMER, AUTUMN)

# Short French month names, January to December (composed Unicode).
MONTH_SHORT_NAMES_FR = ("Jan", "Fév", "Mar", "Avr", "Mai", "Juin",
                        "Juil", "Août", "Sep", "Oct", "Nov", "Déc")


def season_of(month: Column) -> Column:
    return (F.when(month.isin(12, 1, 2), F.lit(WINTER))
            .when(month.between(3, 5), F.lit(SPRING))
            .when(month.between(6, 8), F.lit(SUMMER))
            .when(month.between(9, 11), F.lit(AUTUMN)))


def month_short_name_fr(month: Column) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_SHORT_NAMES_FR])
    return F.element_at(names, month)
