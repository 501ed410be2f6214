"""Input tables and per-site metadata for the predefined queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.conventions import ECOMMERCE, PURCHASE, SAAS
from clickloom.dates import DateWindow
from clickloom.operators.rollups import event_counts
from clickloom.relational import union_with_label
from clickloom.runtime import run_concurrently
from clickloom.sources.layouts import canonical_events
from clickloom.sources.tables import read_table
from clickloom.sources.vocabulary import Vocabulary, load_expected_params, load_roles

SHOP = "shop_export"
PRODUCT = "saas_export"
OUTLET = "outlet_export"
FLAT = "flat_events"
EXPORTS = (SHOP, PRODUCT)
ALL_EXPORTS = (SHOP, PRODUCT, OUTLET)
STOREFRONTS = (SHOP, OUTLET)
EVENT_TABLES = (SHOP, PRODUCT, FLAT)

PROPERTY_TYPE = {SHOP: ECOMMERCE, PRODUCT: SAAS, FLAT: ECOMMERCE}
CONVERSION_EVENTS = {SHOP: PURCHASE, PRODUCT: "subscribe", FLAT: PURCHASE}

FLAT_WINDOW = DateWindow.ending(date(2026, 8, 16))
FLAT_STEPS = ("product", "department", "cart", "purchase", "cancel")

SHOP_DOMAINS = ("quillmart.example",)
SHOP_DIMENSIONS = ("device", "source", "country", "visitor")
SHOP_MONTH = DateWindow(date(2026, 6, 1), date(2026, 6, 30))
SHOP_STEPS = (
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
)

# Maps canonical columns that appear in query results to their names in the export schema.
EXPORT_COLUMN_NAMES = {"cookie_id": "user_pseudo_id", "event_micros": "event_timestamp"}


class Datasets:
    """Reader for the tables in a directory, each stored as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self.path(name))

    def events(self, name: str = SHOP, window: DateWindow | None = None) -> DataFrame:
        return canonical_events(self.table(name), window)

    def inventory(self, name: str = SHOP) -> DataFrame:
        return event_counts(self.events(name))

    def roles(self) -> DataFrame:
        return load_roles(self._spark, self.path("event_roles"))

    def expected_params(self) -> DataFrame:
        return load_expected_params(self._spark, self.path("expected_params"))

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.roles(), self.expected_params())

    def each(
        self, names: Sequence[str], analyse: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Run `analyse` for each table concurrently and union the results, labelled by `dataset`."""
        return union_with_label(
            "dataset", dict(zip(names, run_concurrently(self._spark, analyse, names)))
        )
