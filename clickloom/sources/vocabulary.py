"""Reference data for well-known event names. It labels observed events; no event is required."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.relational import literal_rows
from clickloom.sources.tables import read_table

ROLES_SCHEMA = (
    "event_name string, property_type string, event_role string, event_class string, "
    "stage int, unblocks string"
)
EXPECTED_PARAMS_SCHEMA = "event_name string, param_key string"

# Known events: name, property type, role, class, funnel stage and, for recommended events,
# the part of the funnel that the event makes measurable.
DEFAULT_ROLES = (
    ("session_start", "any", "visit", "noise", 1, "visit"),
    ("first_visit", "any", "visit marker", "noise", None, None),
    ("page_view", "any", "marker", "noise", None, None),
    ("home", "any", "marker", "noise", None, None),
    ("user_engagement", "any", "engagement", "noise", None, None),
    ("scroll", "any", "engagement", "noise", None, None),
    ("click", "any", "engagement", "noise", None, None),
    ("view_search_results", "any", "search", "indicative", None, "browsing"),
    ("view_item_list", "ecommerce", "list view", "indicative", None, "browsing"),
    ("view_item", "ecommerce", "product view", "indicative", 2, "browsing"),
    ("select_item", "ecommerce", "item select", "indicative", 3, "browsing"),
    ("add_to_cart", "ecommerce", "cart add", "indicative", 4, "cart"),
    ("view_cart", "ecommerce", "cart view", "indicative", None, "cart"),
    ("remove_from_cart", "ecommerce", "cart remove", "indicative", None, "cart"),
    ("begin_checkout", "ecommerce", "checkout begin", "indicative", 5, "checkout"),
    ("add_shipping_info", "ecommerce", "payment info", "indicative", 6, "checkout"),
    ("add_payment_info", "ecommerce", "payment info", "indicative", 7, "checkout"),
    ("purchase", "ecommerce", "purchase", "indicative", 8, "purchase"),
    ("purchase_error", "ecommerce", "purchase error", "indicative", None, "purchase"),
    ("view_promotion", "ecommerce", "promotion", "indicative", None, None),
    ("select_promotion", "ecommerce", "promotion", "indicative", None, None),
    ("department", "ecommerce", "list view", "indicative", None, None),
    ("product", "ecommerce", "product view", "indicative", 2, None),
    ("cart", "ecommerce", "cart add", "indicative", 4, None),
    ("cancel", "ecommerce", "order cancel", "indicative", None, None),
    ("sign_up", "saas", "signup", "indicative", 2, "signup"),
    ("signup", "saas", "signup", "indicative", 2, None),
    ("login", "saas", "login", "indicative", None, "retention"),
    ("tutorial_complete", "saas", "activation", "indicative", 3, "activation"),
    ("start_trial", "saas", "trial", "indicative", 4, "trial"),
    ("subscribe", "saas", "subscribe", "indicative", 5, "payment"),
    ("cancel_subscription", "saas", "cancel", "indicative", None, "churn"),
)

# Expected parameters for each known event.
DEFAULT_EXPECTED_PARAMS = {
    "view_item_list": ("items",),
    "view_item": ("items",),
    "select_item": ("items",),
    "add_to_cart": ("items", "currency", "value"),
    "view_cart": ("items", "currency", "value"),
    "remove_from_cart": ("items", "currency", "value"),
    "begin_checkout": ("items", "currency", "value"),
    "add_shipping_info": ("items", "currency", "value"),
    "add_payment_info": ("items", "currency", "value"),
    "purchase": ("value", "currency", "transaction_id"),
    "view_search_results": ("search_term",),
    "view_promotion": ("promotion_id", "creative_name", "items"),
    "select_promotion": ("promotion_id", "creative_name", "items"),
    "start_trial": ("plan",),
    "subscribe": ("plan", "value", "currency"),
    "cancel_subscription": ("plan", "reason"),
}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables: `roles` is keyed by event name, `expected_params` by name and param key."""

    roles: DataFrame
    expected_params: DataFrame


def load_roles(spark: SparkSession, source: str | None = None) -> DataFrame:
    """Load event roles from `source`, or the built-in defaults if it is None."""
    if source is None:
        return literal_rows(spark, DEFAULT_ROLES, ROLES_SCHEMA)
    return read_table(spark, source)


def load_expected_params(spark: SparkSession, source: str | None = None) -> DataFrame:
    """Load deduplicated expected parameters from `source`, or the defaults if it is None."""
    if source is None:
        pairs = [
            (name, key)
            for name, keys in DEFAULT_EXPECTED_PARAMS.items()
            for key in keys
        ]
        return literal_rows(spark, pairs, EXPECTED_PARAMS_SCHEMA)
    return read_table(spark, source).select("event_name", "param_key").distinct()


def load_vocabulary(
    spark: SparkSession,
    roles_source: str | None = None,
    params_source: str | None = None,
) -> Vocabulary:
    """Load the vocabulary from the given tables, using built-in defaults for any omitted."""
    return Vocabulary(
        load_roles(spark, roles_source), load_expected_params(spark, params_source)
    )
