"""The named analytical views: look one up by name, or expose them all to SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundlens.operators import insights, views
from fundlens.schema import Tables

# Each view under its short code and its descriptive name. The third also reads the members.
VIEWS: dict[str, Callable[..., DataFrame]] = {
    "Q1": views.fundraised_per_campaign,
    "Q2": views.above_average_campaigns,
    "Q3": insights.donor_members,
    "Q4": views.managed_events,
    "Q5": views.top_donors,
    "Q6": views.volunteers_per_campaign,
    "Q7": views.fundraiser_events,
    "Q8": views.expenses_by_type,
    "Q9": views.campaign_durations,
    "Q10": views.volunteer_ranking,
    "Q11": views.multi_campaign_donors,
    "Q12": views.campaign_total_cost,
}
BY_NAME: dict[str, Callable[..., DataFrame]] = {
    **{code: fn for code, fn in VIEWS.items()},
    **{fn.__name__.upper(): fn for fn in VIEWS.values()},
}


def view_names() -> list[str]:
    """Descriptive names of all views, in catalog order."""
    return [fn.__name__ for fn in VIEWS.values()]


def needs_members(name: str) -> bool:
    """Whether a view also reads the members table."""
    return BY_NAME.get(str(name).strip().upper()) is insights.donor_members


def run_named_view(t: Tables, name: str, members: DataFrame | None = None) -> DataFrame:
    """The named view; names match case-insensitively and unknown names are refused.

    ``members`` is only needed for the view of donors who are members.
    """
    fn = BY_NAME.get(str(name).strip().upper())
    if fn is None:
        raise KeyError(f"unknown view {name!r}; known: {', '.join(view_names())}")
    if fn is not insights.donor_members:
        return fn(t)
    if members is None:
        raise ValueError("this view needs the members table")
    return fn(t, members)


def register_views(t: Tables, members: DataFrame | None = None) -> None:
    """Register the tables and every view as temp views, so ``spark.sql`` can use them."""
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    for fn in VIEWS.values():
        if members is not None or fn is not insights.donor_members:
            run_named_view(t, fn.__name__, members).createOrReplaceTempView(fn.__name__)
