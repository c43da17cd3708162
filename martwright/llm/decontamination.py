"""Detect benchmark items in documents, even if their numbers, names and units were changed.

1. Normalize documents and items to templates: lowercase tokens without punctuation, with each
   number, name and unit replaced by a typed placeholder (a slot).
2. Hash-join every sliding window of a document's template to the items' windows.
3. Group matches with the same offset into an alignment. An alignment is consistent if its
   substitutions look like a reparameterised question: each item value always has the same
   replacement, and distinct names remain distinct. Windows with changed slots count only in a
   consistent alignment.

All steps use column expressions, and only matching windows are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from martwright.llm.corpus import (
    deduplicate_by_id,
    read_table,
    text_or_empty,
    get_texts_by_id,
    window_starts,
)
from martwright.operators.joins import anti_join
from martwright.staging import materialize, materialize_with_metric

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"
# English number words, and units of length, mass, volume, time, data and money.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_SIGNS = """mm cm m km mi ft yd mg g kg lb lbs oz ml l ms sec min hr hrs mph kph kb mb gb tb usd
    eur gbp inr yen percent inch inches foot feet""".split()
UNIT_NOUNS = """meter metre kilometer kilometre centimeter centimetre mile yard gram kilogram pound
    ounce ton liter litre gallon cup second minute hour day week month year byte degree dollar cent
    euro rupee""".split()
UNITS = [*UNIT_SIGNS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
DIGITS = r"\p{N}+(?:[.,:/]\p{N}+){0,8}"
# A three-letter lookahead rejects most words before the regex tries each number word in turn.
NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[i] + word[i].upper() for word in NUMBER_WORDS}))}]"
    for i in range(3)
)
NUMBER_WORD = (
    rf"(?={NUMBER_WORD_PREFIX})(?i:{'|'.join(NUMBER_WORDS)})(?![\p{{L}}\p{{M}}])"
)
# A number is a single slot in any format: 7, 1,250.5, 3/4, 10:30, twenty-five or 2 million.
NUMBER_PATTERN = rf"(?:{DIGITS}|{NUMBER_WORD})(?:[ -]{NUMBER_WORD}){{0,8}}"
# Matches a number, a word, or a single Han character, since that script has no spaces.
TOKEN_PATTERN = NUMBER_PATTERN + r"|[\p{L}\p{M}&&[^\u3400-\u9FFF]]+|[\u3400-\u9FFF]"
# Broadcast threshold for the benchmark index. Larger indexes use a shuffle join.
BROADCAST_BYTES = 128 << 20


class MatchSettings(NamedTuple):
    """Match thresholds. An item is leaked if coverage reaches `enough_tokens` or `enough_share`."""

    window: int = 8
    # Minimum non-placeholder tokens per window, so tables of numbers and names do not match.
    least_literals: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.7


def template(tokens: Column, with_names: Column | bool = True) -> Column:
    """Canonicalize each token. Names start with an uppercase letter followed by a lowercase one."""

    def canonicalize(token: Column, lowercased: Column) -> Column:
        return (
            when(lowercased.isin(UNITS), UNIT)
            .when(
                lowercased.isin(NUMBER_WORDS)
                | token.contains(" ")
                | token.contains("-"),
                NUMBER,
            )
            .when(F.ascii(token).between(ord("a"), ord("z")), lowercased)
            .when(token.rlike(r"^\p{N}"), NUMBER)
            .when(token.rlike(r"^\p{Lu}\p{Ll}") & with_names, NAME)
            .otherwise(lowercased)
        )

    return zip_with(tokens, transform(tokens, lambda token: lower(token)), canonicalize)


def _tokenize() -> Column:
    return regexp_extract_all(text_or_empty(), lit(TOKEN_PATTERN), 0).alias("tokens")


def _build_windows(
    templates: DataFrame, widths: Column, *passthrough_cols: str
) -> DataFrame:
    """Return each window's `start`, `width`, hash `key`, template `shape` and raw `values`."""
    start, width = col("start"), col("width")
    window_template = F.slice("template", start, width)
    return (
        templates.withColumn("width", explode(widths))
        .withColumn("start", explode(window_starts(size("template"), width)))
        .select(
            *passthrough_cols,
            start,
            width,
            xxhash64(window_template).alias("key"),
            window_template.alias("shape"),
            F.slice("tokens", start, width).alias("values"),
        )
    )


def _build_benchmark_index(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build the window index for the benchmark items.

    Items are indexed both with and without name placeholders, because names cannot be detected in
    an all-uppercase or all-lowercase copy.
    """
    items = benchmark.select("item_id", _tokenize()).distinct()
    templates = items.withColumn("with_names", explode(lit([True, False]))).withColumns(
        {
            "template": template(col("tokens"), col("with_names")),
            "wording": xxhash64("tokens"),
            "item_tokens": size("tokens"),
        }
    )
    widths = array(least("item_tokens", lit(settings.window)))
    literal_count = size(
        F.filter("shape", lambda token: ~token.isin(NAME, NUMBER, UNIT))
    )
    return (
        _build_windows(templates, widths, "item_id", "wording", "item_tokens")
        .filter(literal_count >= max(settings.least_literals, 1))
        .withColumnsRenamed({"start": "item_start", "values": "item_values"})
        .distinct()
    )


def _match_windows(
    texts: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    row_bytes = 2 * octet_length(array_join("item_values", "")) + 64 * col("width")
    index, index_bytes = materialize_with_metric(
        _build_benchmark_index(benchmark, settings), F.sum(row_bytes)
    )
    widths = index.agg(collect_set("width")).first()[0] or [settings.window]
    templates = texts.select("doc_id", _tokenize()).withColumn(
        "template", template(col("tokens"))
    )
    windows = _build_windows(templates, lit(sorted(widths)), "doc_id").drop(
        "width", "shape"
    )
    return windows.join(
        broadcast(index) if index_bytes <= BROADCAST_BYTES else index, "key"
    )


def _normalize_tokens(tokens: str) -> Column:
    return lower(array_join(tokens, " "))


def _is_consistent(substitutions: Column) -> Column:
    """Return whether each item value has a single replacement and names map one-to-one.

    `substitutions` is an array of distinct (kind, item_value, value) structs.
    """

    def is_unique(rows: Column, field: str) -> Column:
        keys = transform(rows, lambda row: concat(row["kind"], row[field]))
        return size(array_distinct(keys)) == size(rows)

    name_substitutions = F.filter(substitutions, lambda row: row["kind"] == NAME)
    return is_unique(substitutions, "item_value") & is_unique(
        name_substitutions, "value"
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return (doc_id, item_id, covered_tokens, item_tokens, reparameterised) for each leaked item.

    `benchmark` must have item_id and text columns. Items shorter than a window must match in full.
    Items with too few literal tokens never match, nor do null or empty texts in either input.
    Duplicate items count once, and a null item_id is preserved. Null and duplicate doc_ids are
    handled as in `deduplicate_by_id`, other columns are ignored, and an empty input yields no rows.
    """
    group_cols = "doc_id", "item_id", "wording", "item_tokens"
    token_matches = _match_windows(get_texts_by_id(docs), benchmark, settings).select(
        *group_cols,
        (col("start") - col("item_start")).alias("shift"),
        (_normalize_tokens("values") == _normalize_tokens("item_values")).alias(
            "unchanged"
        ),
        "item_start",
        posexplode(arrays_zip("shape", "item_values", "values")).alias("step", "token"),
    )
    position = col("item_start") + col("step")
    kind = col("token.shape")
    substitution = struct(
        kind.alias("kind"),
        lower("token.item_values").alias("item_value"),
        lower("token.values").alias("value"),
    )
    # The size of each collected set is bounded by the item length.
    alignments = token_matches.groupBy(*group_cols, "shift").agg(
        collect_set(position).alias("matched"),
        collect_set(when(col("unchanged"), position)).alias("copied"),
        collect_set(when(kind.isin(NAME, NUMBER, UNIT), substitution)).alias(
            "fillings"
        ),
    )
    is_consistent = _is_consistent(col("fillings"))
    covered_positions = when(is_consistent, col("matched")).otherwise(col("copied"))
    min_tokens = least(
        lit(settings.enough_tokens), settings.enough_share * col("item_tokens")
    )
    return (
        alignments.select(
            *group_cols, "copied", explode(covered_positions).alias("place")
        )
        .groupBy(*group_cols, "place")
        .agg(F.max(array_contains("copied", col("place"))).alias("copied"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("covered_tokens"),
            (~F.min("copied")).alias("reparameterised"),
        )
        .filter(col("covered_tokens") >= min_tokens)
        .select("doc_id", "item_id", "covered_tokens", "item_tokens", "reparameterised")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the documents not flagged by `find_leaks`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = materialize(
        find_leaks(docs, benchmark, settings).select("doc_id").distinct()
    )
    return anti_join(docs, contaminated_ids)


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-coverage item."""
    docs = deduplicate_by_id(read_table(spark, corpus_dir, "documents"))
    coverage = col("covered_tokens") / col("item_tokens")
    leak_stats = (
        find_leaks(docs, read_table(spark, corpus_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.max(
                struct(coverage.alias("coverage"), "item_id", "reparameterised")
            ).alias("best"),
        )
    )
    docs_with_stats = docs.select("doc_id").join(leak_stats, "doc_id", "left")
    return docs_with_stats.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        col("best.reparameterised").eqNullSafe(True).alias("reparameterised"),
    )
