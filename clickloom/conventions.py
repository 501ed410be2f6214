"""Event names, parameter keys and placeholder values that trackers commonly send.

These are defaults and heuristics. No analysis requires them to be present in a table.
"""

FIRST_VISIT = "first_visit"
SESSION_START = "session_start"
PAGE_VIEW = "page_view"
PURCHASE = "purchase"

SESSION_ID_PARAM = "ga_session_id"
SESSION_NUMBER_PARAM = "ga_session_number"
PAGE_PARAM = "page_location"
ENGAGED_PARAM = "session_engaged"
VALUE_PARAM = "value"
PLAN_PARAM = "plan"
REASON_PARAM = "reason"
# In a list of expected parameters, this key refers to the event's array of products.
ITEMS_PARAM = "items"

# Navigation events are excluded from funnel discovery.
NAVIGATION_EVENTS = (
    "home",
    "page_view",
    "session_start",
    "user_engagement",
    "first_visit",
)

# Placeholders that trackers send when the traffic source is unavailable.
PLACEHOLDER_SOURCES = ("(data deleted)", "(not set)", "<Other>")

# Placeholder transaction IDs that do not identify an order.
PLACEHOLDER_TRANSACTION_IDS = ("", "(not set)")

ECOMMERCE = "ecommerce"
SAAS = "saas"
PROPERTY_TYPES = (ECOMMERCE, SAAS)
