"""Business account addresses, owners and settings, and the organisation base table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    when,
)

from martwright.functions.dates import from_millis, local_date, week_label
from martwright.functions.documents import first_element, json_field, json_fields
from martwright.functions.rules import contains_any, keyword_bucket
from martwright.functions.text import remove_chars
from martwright.operators.dedupe import top_row
from martwright.operators.joins import lookup
from martwright.settings import DEFAULT_SETTINGS, MartSettings
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import resolve_output_dir

ADDRESS_PARTS = (
    "address_line1",
    "address_line2",
    "address_line3",
    "city",
    "state",
    "pincode",
)
IDENTIFIER_COLUMNS = ["phone", "tax_number"]

# Reporting buckets in order of precedence, each mapped to its selling categories.
# Category spellings match the account settings.
SELLING_BUCKETS = {
    "Acc & CE": ("appliances", "electronics", "computers"),
    "Phones": ("mobiles",),
    "Clothing": ("clothing", "fashion"),
    "Food-FMCG": ("fmcg",),
    "Home & Kitchen": ("home_and_kitchen",),
    "Stationery & Office Supplies": ("stationary",),
    "Toys & Baby Care": ("toy_and_babycare",),
    "Footwear": ("footwear",),
}

# Output columns of the organisation base table, in the order downstream consumers expect.
ORG_BASE_COLUMNS = """
    org_id org_name owner_user_id status pref_product_category owner_user_name owner_phone
    pincode city state created_at registration_week pref_category org_type is_selling_enabled
    selling_enabled_time gstin gstin_value selling_category pref_selling_categories
    inferred_product_category product_category
""".split()


def get_unit_addresses(extract: Extract) -> DataFrame:
    """Return org units with parsed address fields and a full `address`, null if any field is null."""
    address_fields = json_fields(
        "unit_address", **{part: part for part in ADDRESS_PARTS}
    )
    is_complete = concat(*ADDRESS_PARTS).isNotNull()
    return (
        extract.table("org_units")
        .select("*", *address_fields)
        .withColumn("address", when(is_complete, concat_ws(",", *ADDRESS_PARTS)))
    )


def get_accounts(extract: Extract) -> DataFrame:
    """Return accounts with cleaned names and phone numbers, and fields from the profile JSON."""
    return extract.table("orgs").select(
        "org_id",
        "status",
        "created_at",
        col("head_office_org_unit_ref").alias("org_unit_id"),
        col("user_id_owner").alias("owner_user_id"),
        remove_chars("display_name", "\n").alias("org_name"),
        remove_chars("full_name", "\n").alias("owner_user_name"),
        remove_chars("mobile_primary", "-").alias("owner_phone"),
        *json_fields(
            "data",
            org_type="org_type",
            pref_category="pref_category",
            gstin="identity[0].type",
            gstin_value="identity[0].value",
        ),
    )


def with_identifiers(accounts: DataFrame) -> DataFrame:
    """Add `IDENTIFIER_COLUMNS`, using null for empty values and non-GSTIN tax numbers."""
    empty = lit("")
    return accounts.withColumns(
        {
            "phone": nullif("owner_phone", empty),
            "tax_number": when(col("gstin") == "GSTIN", nullif("gstin_value", empty)),
        }
    )


def get_accounts_with_location(extract: Extract) -> DataFrame:
    """Enrich `get_accounts` with the head office's city, state and pincode."""
    offices = get_unit_addresses(extract).select(
        "org_unit_id", "city", "state", "pincode"
    )
    return lookup(get_accounts(extract), offices, "org_unit_id")


def get_first_selling_settings(extract: Extract) -> DataFrame:
    """Return each account's earliest selling settings, without filling nulls from later rows."""
    settings = extract.table("org_prefs").filter(
        contains_any("data", ["isSellingEnabled", "sellingCategories"])
    )
    fields = json_fields(
        "data",
        is_selling_enabled="isSellingEnabled",
        pref_selling_categories="sellingCategories",
    )
    return (
        top_row(settings, "org_id", asc_nulls_first("created_at"), "data")
        .select("org_id", "created_at", *fields)
        .select(
            "org_id",
            "is_selling_enabled",
            col("created_at").alias("selling_enabled_time"),
            "pref_selling_categories",
            keyword_bucket("pref_selling_categories", SELLING_BUCKETS).alias(
                "selling_category"
            ),
        )
    )


def get_inferred_categories(extract: Extract) -> DataFrame:
    """Return one top-ranked inferred category per account, taking the minimum for determinism."""
    top_category = json_field("data", "categories[0].categoryName")
    return (
        extract.table("org_prefs")
        .filter(
            "section = 'insights' AND sub_section = 'categories' AND status = 'ENABLED'"
        )
        .groupBy("org_id")
        .agg(F.min(top_category).alias("inferred_product_category"))
    )


def org_base(extract: Extract) -> DataFrame:
    """Build one row per account with owner, head office, tax identity and product categories."""
    preferred_category = lower(first_element("pref_category"))
    registration_date = local_date(from_millis("created_at"), extract.settings.zone)
    return (
        get_accounts_with_location(extract)
        .join(get_first_selling_settings(extract), "org_id", "left")
        .join(get_inferred_categories(extract), "org_id", "left")
        .withColumns(
            {
                "registration_week": week_label(registration_date),
                "pref_product_category": preferred_category,
                "product_category": coalesce(
                    "inferred_product_category", preferred_category
                ),
            }
        )
        .select(*ORG_BASE_COLUMNS)
    )


def org_base_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/org_base", file_format="orc")


def org_selling_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return when each account first configured selling, and its selling category bucket."""
    return get_first_selling_settings(Extract(spark, source_dir))


def org_inferred_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product category that the platform inferred for each account."""
    return get_inferred_categories(Extract(spark, source_dir))


def org_base_rebuild(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: MartSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the organisation base table and return the written data."""
    table = org_base_table(spark, resolve_output_dir(spark, output_dir))
    return table.replace(org_base(Extract(spark, source_dir, settings)))
