"""Find duplicate accounts that share no phone or tax number by fuzzy name and address matching.

Each account gets match keys that combine a normalized name with a normalized address. A key's score
is a lower bound on the similarity of any two accounts that share it. Linking each of them to a
single representative therefore loses no matches, and the cost stays linear in the number of
accounts even if a third of them are similar.

A normalized name produces one key per character, so keys are generated once per variant (a distinct
normalized name and location) and compared by hash first. The original names and addresses are
joined back only for the matches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from martwright.functions.text import words
from martwright.operators.dedupe import top_row
from martwright.operators.graph import connected_components
from martwright.operators.joins import lookup, semi_join, with_membership_flag
from martwright.plans.accounts import (
    ADDRESS_PARTS,
    IDENTIFIER_COLUMNS,
    get_accounts,
    get_unit_addresses,
    with_identifiers,
)
from martwright.session import get_shuffle_partitions
from martwright.sources.extract import Extract
from martwright.staging import Workspace, materialize

# Stop words: legal suffixes and trade terms that don't distinguish one business from another.
GENERIC_WORDS = """
    agencies agency and co company enterprise enterprises limited llp ltd mart private pvt sons
    store stores the trader traders trading wholesale
""".split()
# Similarity of two names that match once generic words are removed.
CORE_NAME_SIMILARITY = 0.9

# Per match level, the address similarity and the columns that must match.
ADDRESS_MATCH_LEVELS = {
    "door": (1.0, ["city", "address_line2", "address_line1"]),
    "street": (0.75, ["city", "address_line2"]),
    "postal area": (0.5, ["pincode"]),
    "city": (0.25, ["state", "city"]),
}
MIN_SCORE = 0.7
EVIDENCE_COLUMNS = ("name", "address", "name_match", "place_match")
VARIANT_COLUMNS = ("kind", "form", "place_match", "place")


def _build_profiles(extract: Extract) -> DataFrame:
    """Return one row per account, unit and name used at that unit."""
    names = array_distinct(array_compact(array("org_name", "trade_name", "legal_name")))
    accounts = get_accounts(extract).select("org_id", "org_name")
    return lookup(get_unit_addresses(extract), accounts, "org_id", "inner").select(
        "org_id",
        explode(names).alias("name"),
        concat_ws(", ", *ADDRESS_PARTS).alias("address"),
        *(
            nullif(array_join(words(part), ""), lit("")).alias(part)
            for part in ADDRESS_PARTS
        ),
    )


def _with_normalized_names(profiles: DataFrame) -> DataFrame:
    """Explode names into space-free forms: with and without generic words, unsorted and sorted."""
    core_tokens = F.filter(words("name"), lambda word: ~word.isin(GENERIC_WORDS))
    name_forms = [
        struct(lit(kind).alias("kind"), array_join(ordered_tokens, "").alias("form"))
        for kind, tokens in (("whole", words("name")), ("core", core_tokens))
        for ordered_tokens in (tokens, sort_array(tokens))
    ]
    return profiles.select("*", inline(array_distinct(array(*name_forms)))).filter(
        "form <> ''"
    )


def _explode_address_levels() -> Column:
    address_levels = [
        struct(
            lit(level).alias("place_match"),
            lit(similarity).alias("closeness"),
            when(concat(*parts).isNotNull(), concat_ws("/", *parts)).alias("place"),
        )
        for level, (similarity, parts) in ADDRESS_MATCH_LEVELS.items()
    ]
    return inline(array(*address_levels))


def _explode_profile_variants(profiles: DataFrame, min_score: float) -> DataFrame:
    """Return one row per profile and variant whose address similarity can reach `min_score`."""
    # Each profile explodes into many rows, so repartition before the data grows.
    repartitioned = profiles.repartition(
        get_shuffle_partitions(profiles.sparkSession), "org_id", "address"
    )
    exploded = _with_normalized_names(repartitioned).select(
        "*", _explode_address_levels()
    )
    return exploded.filter(col("place").isNotNull() & (sqrt("closeness") >= min_score))


def _aggregate_variants(profile_variants: DataFrame) -> DataFrame:
    """Return one row per variant with its min (`first`) and max (`last`) account id.

    The surrogate id `number` is stable only once the result is materialized.
    """
    org_id_bounds = F.min("org_id").alias("first"), F.max("org_id").alias("last")
    variants = profile_variants.groupBy(*VARIANT_COLUMNS, "closeness").agg(
        *org_id_bounds
    )
    return variants.withColumn("number", monotonically_increasing_id())


def _generate_match_keys(
    variants: DataFrame, min_score: float, allow_typos: Column
) -> DataFrame:
    """Generate the exact and typo-tolerant match keys that score at least `min_score`.

    Two names match with a typo if deleting at most one character from each makes them equal.
    `dropped` is the position of that character, 0 for no deletion, and -1 for the exact-match key.
    The shorter the remaining string, the larger the typo penalty.
    """
    form = col("form")
    dropped_pos = col("dropped")
    length = F.length("spelling")
    spelling = when(
        dropped_pos > 0, overlay(form, lit(""), dropped_pos, lit(1))
    ).otherwise(form)
    form_score = when(col("kind") == "core", CORE_NAME_SIMILARITY).otherwise(1.0)
    spelling_score = when(dropped_pos >= 0, length / (length + 2)).otherwise(1.0)
    match_key = concat_ws("@", "name_match", "spelling", "place_match", "place")
    max_dropped_pos = when(allow_typos, F.length(form)).otherwise(-1)
    return (
        variants.select(
            "*", explode(sequence(lit(-1), max_dropped_pos)).alias("dropped")
        )
        .withColumn("spelling", spelling)
        .withColumn(
            "name_match", concat_ws(" ", "kind", when(dropped_pos >= 0, "with a typo"))
        )
        .withColumn("score", sqrt(form_score * spelling_score * col("closeness")))
        .filter(col("score") >= min_score)
        .withColumn("key", match_key)
    )


def _build_match_edges(variants: DataFrame, min_score: float) -> DataFrame:
    """Link each variant to the smallest account id of each of its keys that accounts share.

    `variants` must be materialized. A key covers only names within one character of a single
    spelling, so its window partition stays small regardless of the number of accounts. A variant
    that shares no key with another can only match its own accounts, and its exact key scores
    highest for those. Hash collisions only cause extra comparisons on the full key.
    """
    hash_window = Window.partitionBy("digest")
    key_window = Window.partitionBy("key")
    candidates = (
        _generate_match_keys(variants, min_score, lit(True))
        .select("number", xxhash64("key").alias("digest"))
        .withColumn("least", F.min("number").over(hash_window))
        .withColumn("greatest", F.max("number").over(hash_window))
        .filter("least <> greatest")
    )
    flagged = with_membership_flag(variants, candidates, "number", "contested")
    return (
        _generate_match_keys(
            flagged.filter("contested OR first <> last"), min_score, col("contested")
        )
        .withColumn("target", F.min("first").over(key_window))
        .withColumn("other", F.max("last").over(key_window))
        .filter("target <> other")
        .groupBy(*VARIANT_COLUMNS, "target", "name_match")
        .agg(F.max("score").alias("score"))
    )


def _with_unlinked_count(members: DataFrame) -> DataFrame:
    """Count the group members that share no identifier with each account (inclusion-exclusion)."""
    members = members.withColumns(
        {
            name: struct(name, when(isnull(name), col("org_id")))
            for name in IDENTIFIER_COLUMNS
        }
    )
    with_counts = members
    for name, id_cols in (
        ("phones", ["phone"]),
        ("taxes", ["tax_number"]),
        ("twice", IDENTIFIER_COLUMNS),
    ):
        id_counts = members.groupBy("group_id", *id_cols).agg(count("*").alias(name))
        with_counts = lookup(with_counts, id_counts, ["group_id", *id_cols])
    return with_counts.withColumn(
        "unlinked_lookalikes", expr("group_size - phones - taxes + twice")
    )


def duplicate_org_matching(
    spark: SparkSession, source_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Find groups of likely duplicate accounts in which some share no phone or tax number.

    Returns one row per account with its group, the number of group members it shares no identifier
    with, and its best match as evidence. Matches that score below `min_score` are ignored.
    """
    extract = Extract(spark, source_dir)
    with Workspace(spark) as workspace:
        profile_variants = _explode_profile_variants(
            workspace.store(_build_profiles(extract)), min_score
        )
        edges = _build_match_edges(
            workspace.store(_aggregate_variants(profile_variants)), min_score
        )
        matches = lookup(profile_variants, edges, VARIANT_COLUMNS, "inner")
        best_matches = workspace.store(
            top_row(matches, ["org_id", "target"], desc("score"), *EVIDENCE_COLUMNS)
        )
        groups = connected_components(
            best_matches.selectExpr("org_id AS source", "target")
        )
        members = workspace.store(
            top_row(best_matches, "org_id", desc("score"), *EVIDENCE_COLUMNS)
            .join(groups.toDF("org_id", "group_id", "group_size"), "org_id")
            .join(
                with_identifiers(get_accounts(extract)).select(
                    "org_id", *IDENTIFIER_COLUMNS
                ),
                "org_id",
            )
        )
        with_counts = materialize(
            _with_unlinked_count(members).select(
                "org_id",
                "group_id",
                "group_size",
                "unlinked_lookalikes",
                *EVIDENCE_COLUMNS,
                "score",
            )
        )
    return semi_join(
        with_counts, with_counts.filter("unlinked_lookalikes > 0").select("group_id")
    )
