"""Aggregate a state transition log into one row per entity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Deduplication key: identifies an event, even if it was loaded more than once.
EVENT_KEY = ("entity_id", "new_state", "created_at")


def _transition_time(states: tuple[str, ...]) -> Column:
    return when(col("new_state").isin(*states), col("created_at"))


def first_transition_time(*states: str) -> Column:
    """Aggregate to the time the entity first entered any of `states`, or null if it never did."""
    return F.min(_transition_time(states))


def last_transition_time(*states: str) -> Column:
    """Aggregate to the time the entity last entered any of `states`, or null if it never did."""
    return F.max(_transition_time(states))


def aggregate_state_times(
    state_log: DataFrame, key: str, **milestones: Column
) -> DataFrame:
    """Return one row per entity, with its ID renamed to `key` and a column for each milestone.

    Min and max are unaffected by duplicates and load order, and support map-side aggregation.
    """
    grouped = state_log.withColumnRenamed("entity_id", key).groupBy(key)
    return grouped.agg(*(agg_expr.alias(name) for name, agg_expr in milestones.items()))


def get_first_transition_times(
    state_log: DataFrame, key: str, **states: str
) -> DataFrame:
    """Return when each entity first entered each of `states`, reading only rows for those states."""
    transitions = state_log.filter(col("new_state").isin(*states.values()))
    return aggregate_state_times(
        transitions,
        key,
        **{name: first_transition_time(state) for name, state in states.items()}
    )
