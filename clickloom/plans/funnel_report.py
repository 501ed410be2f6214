"""The main job: discover a table's events, build a funnel report from them, and persist it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from clickloom.conventions import PURCHASE
from clickloom.dates import DateWindow
from clickloom.functions.aggregates import total
from clickloom.functions.ratios import safe_ratio
from clickloom.operators.discovery import discover_steps, event_inventory
from clickloom.operators.funnels import (
    count_sessions_by_event,
    funnel_from_session_counts,
    step_dropoff,
    user_conversion,
)
from clickloom.operators.rollups import event_counts, session_table
from clickloom.operators.segments import (
    ALL,
    MIN_SESSIONS,
    SEGMENT_KEY,
    explode_segments,
)
from clickloom.plans.sections import LazyResult, Sections
from clickloom.relational import (
    volume_sort_order,
    null_safe_join,
    literal_rows,
    top_k,
    union_all,
)
from clickloom.runtime import materialize
from clickloom.sources.history import MetricHistory
from clickloom.sources.layouts import canonical_events
from clickloom.sources.snapshots import Snapshot, SnapshotStore
from clickloom.sources.tables import scan_events

DIMENSIONS = ("source", "browser", "state")
REPORT_DIMENSIONS = (ALL, *DIMENSIONS)
DROPOFF_DIMENSIONS = ("source", "browser")
TOP_STATES = 15
HISTORY_FOLDER = "history"

_HISTORY_SCHEMA = (
    "run_id bigint, dataset string, run_date timestamp, metric string, value double,"
    " from_step string, to_step string, window_start date, window_end date"
)


def funnel_report(
    spark: SparkSession,
    table: str,
    start: date | None,
    end: date,
    output: str,
    steps: Sequence[str] | None = None,
    run_id: str | None = None,
) -> Snapshot:
    """Build the funnel report for a flat table or nested export, from `start` to `end` inclusive.

    The sections 'inventory', 'steps', 'funnels', 'dropoffs' and 'user_conversion' are written to a
    new snapshot under `output` and published as the latest report. Baseline metrics are appended
    to the history there. If discovery fails, nothing is written. A section that fails later is
    recorded in the snapshot's `failures`, and the other sections are still written.

    `start` defaults to a 180-day lookback. If `steps` is omitted, steps are discovered and ordered
    by frequency. Pass the `run_id` of an unfinished run to resume it.
    """
    window = DateWindow(start, end) if start else DateWindow.ending(end)
    events = canonical_events(scan_events(spark, table, window))
    inventory = materialize(event_counts(events))

    store = SnapshotStore(spark, output)
    arguments = {"table": table, "window": str(window), "steps": list(steps or ())}
    snapshot = store.open_run(run_id, arguments)
    report = Sections(snapshot)
    sessions = explode_segments(
        session_table(events, None, DIMENSIONS, by_id_alone=True), REPORT_DIMENSIONS
    )
    get_session_counts = LazyResult(
        lambda: count_sessions_by_event(sessions, SEGMENT_KEY)
    )
    builders = {
        "inventory": lambda: event_inventory(inventory).orderBy(
            volume_sort_order("events", "event_name")
        ),
        "steps": lambda: (
            _build_steps_table(spark, steps) if steps else discover_steps(inventory)
        ),
        "funnels": lambda: _build_funnels(get_session_counts(), report["steps"]),
        "dropoffs": lambda: _build_dropoffs(report["funnels"]),
        "user_conversion": lambda: _last_step_user_conversion(events, report["steps"]),
    }
    report.define(builders)
    report.write(builders)
    with report.recording_failure(HISTORY_FOLDER):
        started_at = snapshot.started_at
        baseline = _baseline_metrics(get_session_counts(), report["funnels"], window)
        MetricHistory(spark, f"{output}/{HISTORY_FOLDER}").append_run(
            int(started_at.strftime("%y%m%d%H%M%S%f")), table, started_at, baseline
        )
    store.publish(snapshot, report.failures)
    return snapshot


def history_trend(spark: SparkSession, output: str) -> DataFrame:
    """Compare each metric logged under `output` with the previous window that recorded it.

    Reads only the stored history. If several runs share a table and window, the latest is used.
    """
    metric_key = ["dataset", "metric", "from_step", "to_step"]
    history = MetricHistory(spark, f"{output}/{HISTORY_FOLDER}")
    logged_metrics = (
        history.read() if history.exists else literal_rows(spark, [], _HISTORY_SCHEMA)
    )
    values = logged_metrics.groupBy("window_start", "window_end", *metric_key)
    values = values.agg(max_by("value", "run_id").alias("value"))
    previous = lag("value").over(
        Window.partitionBy(*metric_key).orderBy("window_start", "window_end")
    )
    return values.withColumns(
        {"previous_value": previous, "change": col("value") - previous}
    )


def _build_steps_table(spark: SparkSession, steps: Sequence[str]) -> DataFrame:
    return literal_rows(spark, enumerate(steps, 1), "step_no int, event_name string")


def _build_funnels(session_counts: DataFrame, steps: DataFrame) -> DataFrame:
    """Build the overall and per-segment funnels, keeping only the top states by session count."""
    is_state = col("dimension") == "state"
    states = session_counts.filter(
        is_state & isnull("event_name") & (col("sessions") >= MIN_SESSIONS)
    )
    top_states = top_k(
        states, TOP_STATES, volume_sort_order("sessions", "segment")
    ).select(*SEGMENT_KEY)
    filtered_counts = session_counts.filter(~is_state).unionByName(
        null_safe_join(session_counts, top_states, SEGMENT_KEY, "left_semi")
    )
    funnels = funnel_from_session_counts(filtered_counts, steps, SEGMENT_KEY)
    return funnels.orderBy(
        "dimension", *volume_sort_order("base", "segment"), "step_no"
    )


def _build_dropoffs(funnels: DataFrame) -> DataFrame:
    segment_funnels = funnels.filter(col("dimension").isin(*DROPOFF_DIMENSIONS))
    dropoffs = step_dropoff(segment_funnels, SEGMENT_KEY)
    return dropoffs.orderBy(
        "dimension", *volume_sort_order("sessions", "segment"), "step_no"
    )


def _last_step_user_conversion(events: DataFrame, steps: DataFrame) -> DataFrame:
    step_no, goal = steps.agg(F.max("step_no"), max_by("event_name", "step_no")).first()
    conversion = user_conversion(events, "source", goal).orderBy(
        volume_sort_order("users", "segment")
    )
    return conversion.withColumns(
        {"step_no": lit(step_no).cast("int"), "event_name": lit(goal).cast("string")}
    )


def _baseline_metrics(
    session_counts: DataFrame, funnels: DataFrame, window: DateWindow
) -> DataFrame:
    """Return total 'sessions', each step's 'rate', and its 'ratio' to the next step and purchase."""
    is_overall = col("dimension") == ALL
    event_name = col("event_name")
    null_step = lit(None)

    def to_metric_rows(
        df: DataFrame, metric: str, start: Column, end: Column, value: Column
    ) -> DataFrame:
        return df.select(
            lit(metric).alias("metric"),
            value.cast("double").alias("value"),
            start.cast("string").alias("from_step"),
            end.cast("string").alias("to_step"),
        )

    steps = funnels.filter(is_overall)
    step = struct(event_name, "sessions")
    next_step = lead(step).over(Window.orderBy("step_no"))
    purchase_step = F.max(when(event_name == PURCHASE, step)).over(Window.partitionBy())
    pairs = steps.withColumn("targets", array_distinct(array(next_step, purchase_step)))
    pairs = pairs.withColumn("to", explode("targets")).filter(
        col("to.event_name") != event_name
    )
    sessions = session_counts.agg(
        total("sessions", is_overall & event_name.isNull()).alias("sessions")
    )
    ratio = safe_ratio("to.sessions", "sessions")
    metrics = [
        to_metric_rows(sessions, "sessions", null_step, null_step, col("sessions")),
        to_metric_rows(steps, "rate", null_step, event_name, col("share")),
        to_metric_rows(pairs, "ratio", event_name, col("to.event_name"), ratio),
    ]
    window_columns = {"window_start": lit(window.start), "window_end": lit(window.end)}
    return union_all(metrics).withColumns(window_columns)
