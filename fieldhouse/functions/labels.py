"""Text labels shown in reports, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(value: Column) -> Column:
    """Print a double in plain decimal without a trailing ``.0``: 250.0 -> '250', 1.5 -> '1.5'.

    Spark prints large and tiny doubles in scientific notation (1.0E7), so those
    are formatted with all the places that a double can have, then stripped of trailing zeros.
    """
    text = value.cast("string")
    plain = F.regexp_replace(F.format_string("%.340f", value), r"\.?0+$", "")
    return (F.when(value.isNull(), F.lit(None))
            .when(text.rlike("[eE]"), plain)
            .otherwise(F.regexp_replace(text, r"\.0$", "")))


def stat_label(stat_type: Column, value: Column) -> Column:
    """'<stat_type>: <value>'; null when either part is null."""
    return F.concat(stat_type, F.lit(": "), plain_number(value))


def sorted_join(labels: Column, sep: str = ", ") -> Column:
    """Aggregate labels into one text, sorted as binary text, repeats kept; null when there are none."""
    items = F.array_sort(F.collect_list(labels))
    return F.when(F.size(items) > 0, F.array_join(items, sep))


def team_label(team_name: Column, code: Column) -> Column:
    """The team's name when the code resolves to a team, else the raw code."""
    return F.coalesce(team_name, code)


def player_label(name: Column, position: Column, team: Column) -> Column:
    """'<name> (<position> - <team>)' with a null part printed as 'None'."""
    none = F.lit("None")
    return F.concat(F.coalesce(name, none), F.lit(" ("), F.coalesce(position, none), F.lit(" - "),
                    F.coalesce(team, none), F.lit(")"))


def label_name(label: Column) -> Column:
    """The name part of a player label: the text before the first ' ('."""
    return F.substring_index(label, " (", 1)
