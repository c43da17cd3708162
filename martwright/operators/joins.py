"""Join helpers that tolerate skewed keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from martwright.operators import Keys, as_key_list

# `lookup`, or an equivalent function that uses a different join strategy.
JoinFunction = Callable[..., DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = False,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join `table` to `rows` on same-named keys, distributing hot and null keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A table that was just grouped or deduplicated by the join key doesn't:
    its partitioning is reused, and the hot key stays in one task. Null-safe equality hashes the key
    differently, which forces a separate shuffle of the table. That also gives Spark the table's
    actual size, which it uses to decide whether to broadcast it.

    Null keys match nothing unless `match_nulls` is set. If both sides have one row per key there
    is no skew, and a plain join avoids the extra shuffle.

    If the first key is a string and often null, set `spread_nulls_by` to a string id column of
    `rows`. Rows with a null key are then shuffled by that id instead of landing in one partition.
    """
    if match_nulls and spread_nulls_by:
        raise ValueError("null keys that have to match can't be spread")
    aliases = {key: f"_lookup_{key}" for key in as_key_list(on)}
    if not match_nulls:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in aliases))
    predicates = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    if spread_nulls_by:
        first_key = as_key_list(on)[0]
        predicates.append(
            f"coalesce(`{first_key}`, `{spread_nulls_by}`) = `{aliases[first_key]}`"
        )
    join_condition = expr(" AND ".join(predicates))
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` that match a row of `keys` on all columns of `keys`."""
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(rows, keys.distinct(), keys.columns, "left_anti")


def with_membership_flag(
    rows: DataFrame,
    members: DataFrame,
    on: Keys,
    flag_col: str,
    join_fn: JoinFunction = lookup,
) -> DataFrame:
    """Add a boolean `flag_col` for whether the key is in `members`, without duplicating rows."""
    flagged_keys = (
        members.select(*as_key_list(on)).distinct().withColumn(flag_col, lit(True))
    )
    return join_fn(rows, flagged_keys, on).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def prefix_columns(table: DataFrame, prefix: str, **renames: str) -> DataFrame:
    """Apply `renames` and prefix all other columns, so `table` can be joined more than once."""
    return table.toDF(
        *(renames.get(name, f"{prefix}_{name}") for name in table.columns)
    )
