"""Generate small, random test tables with frequent and varied data quality issues.

Values have low cardinality so that ties, duplicates and boundary values occur often.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from pyspark.sql.types import StructType

from clickloom.sources.schemas import EXPORT_SCHEMA, FLAT_SCHEMA
from clickloom.sources.vocabulary import DEFAULT_EXPECTED_PARAMS, DEFAULT_ROLES
from tests.building import (
    LINES_SCHEMA,
    MONDAY,
    micros,
    on,
    make_param,
    visit,
    write_rows,
)


def _build_schema(**columns: str) -> StructType:
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


SCHEMAS = {
    "shop_export": EXPORT_SCHEMA,
    "saas_export": EXPORT_SCHEMA,
    "outlet_export": EXPORT_SCHEMA,
    "flat_events": FLAT_SCHEMA,
    "export_lines": LINES_SCHEMA,
    "run_log": _build_schema(
        run_id="long", dataset="string", run_date="timestamp", baseline="string"
    ),
    "events": _build_schema(
        event_id="long", user_id="long", event_type="string", props="string"
    ),
    "scan_requests": _build_schema(
        request_id="long", dataset="string", start_date="string", end_date="string"
    ),
}
ROLES_SCHEMA = _build_schema(
    event_name="string",
    property_type="string",
    event_role="string",
    event_class="string",
    stage="integer",
    unblocks="string",
)

SHOP_FUNNEL = [
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
]
COMMON_EVENTS = [*["session_start", "page_view"] * 2, "first_visit", "", None]
SHOP_EVENTS = [
    *COMMON_EVENTS,
    *SHOP_FUNNEL * 2,
    "select_item",
    "Purchase",
    "gift.wrap",
    "click",
]
SAAS_EVENTS = [
    *COMMON_EVENTS,
    *[
        "sign_up",
        "signup",
        "tutorial_complete",
        "start_trial",
        "subscribe",
        "cancel_subscription",
    ],
]
FLAT_EVENTS = [
    "home",
    "product",
    "department",
    "cart",
    "purchase",
    "cancel",
    "Cart",
    "it's",
    None,
]
# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
LABELS = ["a", "B", "a ", "", None, "～", "\U0001f600"]
SOURCES = [
    *LABELS,
    "(not set)",
    "<Other>",
    "www.quillmart.example",
    "notquillmart.example",
]
PAGES = [
    "https://s.example/",
    "https://s.example/p/1",
    "https://s.example/p/1?x=1",
    "?q",
    "",
    None,
]
# Day offsets include gaps of over a week; second offsets fall on or near the analysis thresholds.
DAY_OFFSETS = [-12, -11, -1, 0, 1, 6, 7, 8, 14, 21, 28, 29, 30, 49, 50, 56, 70, 71, 77]
SECOND_OFFSETS = [
    0,
    0,
    1,
    1.000001,
    2,
    599.999999,
    600,
    1800,
    2400,
    3600.000001,
    86399.999999,
    86400,
]
AMOUNTS = [None, None, 0.0, 12.5, -3.25, float("nan"), float("inf")]
# Intentionally invalid JSON objects that lenient parsers may accept.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '[{"a":1}]',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    "{'a':1}",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> Path:
    rng = Random(seed)
    shop_rows = generate_export_rows(rng, SHOP_EVENTS, sessions=450)
    funnel_rows = [
        row for session in range(3) for row in visit(SHOP_FUNNEL, "script", session)
    ]
    tables = {
        "shop_export": shop_rows + funnel_rows,
        "saas_export": generate_export_rows(rng, SAAS_EVENTS, sessions=250),
        "flat_events": generate_flat_rows(rng, 2500),
        "export_lines": _generate_raw_lines(rng, shop_rows),
        "run_log": [
            _generate_run_log_row(rng, run_id) for run_id in rng.sample(range(900), 80)
        ],
        "events": [_generate_json_event(rng) for _ in range(150)],
        "scan_requests": [
            _generate_scan_request(rng, request_id) for request_id in range(40)
        ],
        "outlet_export": generate_export_rows(rng, SHOP_EVENTS, sessions=100),
    }
    return _write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> Path:
    requests = [{"request_id": 1}, {"request_id": 2, "dataset": "elsewhere"}]
    return _write_tables(
        output_dir, {name: [] for name in SCHEMAS} | {"scan_requests": requests}
    )


def generate_export_rows(
    rng: Random, event_names: list[str | None], sessions: int
) -> list[dict]:
    rows = []
    for _ in range(sessions):
        visitor_id, day = rng.randrange(sessions // 2), rng.choice(DAY_OFFSETS)
        session_id = rng.randrange(250)
        source = rng.choice(SOURCES)
        for _ in range(rng.choices([1, 2, 5, 14, 101], [4, 4, 6, 3, 0.2])[0]):
            row = _generate_export_row(
                rng, rng.choice(event_names), visitor_id, session_id, day, source
            )
            n_duplicates = rng.choices([0, 1, 2], [20, 2, 1])[0]
            rows += [
                row,
                *[
                    {**row, "event_date": _generate_shard_date(rng, day)}
                    for _ in range(n_duplicates)
                ],
            ]
    rng.shuffle(rows)
    return rows


def generate_flat_rows(rng: Random, n_rows: int) -> list[dict]:
    def generate_row() -> dict:
        day = datetime(
            2026, *rng.choice([(2, 16), (2, 17), (5, 31), (8, 16)]), tzinfo=UTC
        )
        session = rng.randrange(400)
        return {
            "id": _maybe_null(rng, rng.randrange(n_rows)),
            "created_at": _maybe_null(
                rng, day + timedelta(seconds=rng.choice(SECOND_OFFSETS))
            ),
            "user_id": _maybe_null(rng, rng.randrange(60), missing=0.4),
            "session_id": [None, "", " "][session] if session < 3 else f"s{session}",
            "event_type": rng.choice(FLAT_EVENTS),
            "uri": rng.choice(PAGES),
            "browser": rng.choice(LABELS),
            "traffic_source": rng.choice(LABELS),
            "state": _maybe_null(rng, ["Texas", "texas", None][session % 3]),
        }

    rows = [generate_row() for _ in range(n_rows)]
    return rows + rows[:40]


def _maybe_null(rng: Random, value, missing: float = 0.04):
    return None if rng.random() < missing else value


def _generate_shard_date(rng: Random, day: int) -> str:
    return on(day + rng.choices([0, 1, 7], [10, 1, 1])[0]).strftime("%Y%m%d")


def _generate_export_row(
    rng: Random,
    event_name: str | None,
    visitor_id: int,
    session_id: int,
    day: int,
    source: str | None,
) -> dict:
    amount = {
        "string_value": rng.choice([None, "7"]),
        "int_value": rng.choice([None, None, 4]),
        "float_value": rng.choice(AMOUNTS),
        "double_value": rng.choice(AMOUNTS),
    }
    params = [
        _maybe_null(rng, make_param("ga_session_id", _maybe_null(rng, session_id))),
        make_param("page_location", rng.choice(PAGES)),
        make_param("session_engaged", rng.choice(["1", "0", 1, 0, None])),
        _maybe_null(
            rng, {"key": "value", "value": amount}, missing=0.02 if day < 20 else 0.5
        ),
        _maybe_null(
            rng, make_param("currency", rng.choice(["USD", "", 1])), missing=0.03
        ),
        *[
            make_param(key, rng.choice(LABELS))
            for key in rng.sample(["plan", "reason", None], 2)
        ],
    ]
    if rng.random() < 0.1:
        extra_key = rng.choice(
            ["ga_session_id", "page_location", "value", "plan", "items"]
        )
        params.insert(
            rng.randrange(len(params)),
            make_param(extra_key, rng.choice([3, "x", None])),
        )
    timestamp_day = rng.choices([day, -2400, -30000], [60, 1, 1])[0]
    items = [
        _maybe_null(rng, {"item_category": rng.choice(LABELS)}, 0.2) for _ in range(3)
    ]
    row = {
        "event_timestamp": micros(timestamp_day, rng.choice(SECOND_OFFSETS)),
        "event_name": event_name,
        "user_id": rng.choices(
            [None, "", f"u{visitor_id}", f"u{visitor_id + 1}"], [30, 1, 8, 1]
        )[0],
        "user_pseudo_id": (
            f"u{visitor_id}" if visitor_id % 9 else ["", "robot"][visitor_id % 2]
        ),
        "user_first_touch_timestamp": (
            micros(DAY_OFFSETS[visitor_id % 19] - 1, 86400 - visitor_id % 2)
            if visitor_id % 4
            else None
        ),
        "event_params": params if rng.random() > 0.02 else [],
        "items": items[: rng.randrange(4)],
        "device": {
            "category": _maybe_null(rng, LABELS[visitor_id % 3], missing=0.2),
            "web_info": _maybe_null(rng, {"browser": rng.choice(LABELS)}),
        },
        "traffic_source": {
            "source": source if rng.random() > 0.2 else rng.choice(SOURCES)
        },
        "geo": {
            "country": _maybe_null(rng, f"land {visitor_id % 15}", 0.3),
            "state": "north",
        },
        "platform": rng.choice(["WEB", ""]),
        "ecommerce": {
            "transaction_id": rng.choice([None, "", "(not set)", f"T{visitor_id % 40}"])
        },
        "event_value_in_usd": rng.choice(AMOUNTS),
    }
    return {"event_date": _generate_shard_date(rng, day)} | {
        k: _maybe_null(rng, v) for k, v in row.items()
    }


def _to_export_json_value(rng: Random, value):
    """Convert a value to the JSON export format: omit null fields and quote most integers."""
    if isinstance(value, dict):
        fields = {
            key: _to_export_json_value(rng, field) for key, field in value.items()
        }
        return {key: field for key, field in fields.items() if field is not None}
    if isinstance(value, list):
        return [_to_export_json_value(rng, entry) for entry in value]
    if isinstance(value, float) and value - value != 0:
        return None
    return str(value) if isinstance(value, int) and rng.random() < 0.7 else value


def _generate_raw_lines(rng: Random, shop_rows: list[dict]) -> list[dict]:
    events = (
        rng.sample(shop_rows, 50)
        + generate_export_rows(rng, SHOP_EVENTS, sessions=8)[:30]
    )
    overrides = [
        *[{}] * 8,
        {"event_date": "20260901"},
        {"event_value_in_usd": 99.5, "note": {"unknown": ['"quoted"']}},
        *[
            {"event_date": text}
            for text in (None, "20260631", "2026-06-01", "20260601\n")
        ],
        *[
            {"event_timestamp": timestamp}
            for timestamp in (None, "soon", 1.5, 2**63, " 1")
        ],
    ]

    def generate_payload() -> str | None:
        text = json.dumps(
            _to_export_json_value(rng, rng.choice(events) | rng.choice(overrides))
        )
        truncated = text[: rng.randrange(len(text))]
        variants = [text, f" {text}\n", truncated, rng.choice(INVALID_JSON_OBJECTS)]
        return rng.choices(variants, [8, 1, 1, 1])[0]

    return [
        {
            "line_id": line_id,
            "file_name": f"delivery-{line_id % 3}.json",
            "delivered_at": MONDAY + timedelta(days=line_id % 3),
            "payload": generate_payload(),
        }
        for line_id in range(250)
    ]


def _generate_json_text(rng: Random, values: list) -> str | None:
    keys = rng.sample(["rate", "Rate", "sessions", "a.b"], rng.randrange(4))
    text = json.dumps({key: rng.choice(values) for key in keys})
    return rng.choices([text, text[:-1], rng.choice(INVALID_JSON_OBJECTS)], [6, 1, 2])[
        0
    ]


def _generate_run_log_row(rng: Random, run_id: int) -> dict:
    values = [
        "0.25",
        "0",
        3,
        1.5,
        "-2e3",
        "1e999",
        "NaN",
        "n/a",
        "",
        None,
        True,
        [1],
        {"a": "1"},
    ]
    return {
        "run_id": run_id,
        "dataset": rng.choice(["one", "One"]),
        "run_date": MONDAY + timedelta(hours=12 * rng.randrange(8)),
        "baseline": _generate_json_text(rng, values),
    }


def _generate_json_event(rng: Random) -> dict:
    props = _generate_json_text(rng, [1, None, {"inner": 1}])
    return {
        "event_id": rng.randrange(100),
        "user_id": _maybe_null(rng, rng.randrange(10), missing=0.2),
        "event_type": rng.choice(LABELS),
        "props": rng.choice([props, props, '{"rate": 1, "rate": 2}']),
    }


def _generate_scan_request(rng: Random, request_id: int) -> dict:
    dates = [None, "2026-02-17", "2026-05-31", "2026-06-08", "2026-07-21", "2026-08-16"]
    tables = ["flat_events", "shop_export", "saas_export"]
    invalid_dates = ["2026-6-1", "2026-02-30", "2026-06-01 ", "20260601", ""]
    return {
        "request_id": request_id,
        "dataset": rng.choice([None, "Shop", *tables * 2]),
        "start_date": rng.choice(dates[:4] * 5 + invalid_dates),
        "end_date": rng.choice([*dates * 4, *invalid_dates, "9999-12-31"]),
    }


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", rows, SCHEMAS[name])
    roles = [dict(zip(ROLES_SCHEMA.names, role)) for role in DEFAULT_ROLES]
    write_rows(output_dir / "event_roles.parquet", roles, ROLES_SCHEMA)
    expected_params = [
        {"event_name": name, "param_key": key}
        for name, keys in DEFAULT_EXPECTED_PARAMS.items()
        for key in keys
    ]
    expected_params_schema = _build_schema(event_name="string", param_key="string")
    write_rows(
        output_dir / "expected_params.parquet", expected_params, expected_params_schema
    )
    return output_dir
