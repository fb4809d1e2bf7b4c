"""Raw tables made almost entirely of edge cases: ties, duplicates, boundary values and hot keys.

All data is synthetic, including the corrupted texts and files.
"""

import random
from datetime import date, datetime, timedelta

from starmart.model.layouts import EVENTS, ORDERS, REVIEWS, SURVEY
from tests.samples import to_csv_bytes, order, response, upload

MISSING = [None, "", "NA", "nan", "#N/A N/A", "None"]
NUMBERS = [
    "0",
    "1",
    "2",
    "3",
    "5",
    "12.7",
    "-2.7",
    "2.675",
    "-1.005",
    "30.5",
    "+4",
    ".5",
    "4.",
    "2.5e2",
    "1E-3",
    " 12 ",
    "\xa07\u3000",
    "8\n",
    "007",
    "1,200",
    "5f",
    "inf",
    "-",
    "٣",
    "1 2",
    "99999999.99",
    "99999999.995",
    "2147483647.4",
    "2147483647.5",
    "-2147483648.9",
    "1e12",
]
TEXTS = [
    "plain",
    "Plain",
    " plain",
    "plain\t",
    " ",
    " nan ",
    "é",
    "～",
    "\U0001f35c",
    'say "hi"',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "back\\slash",
    "#1",
    "x" * 50 + "  ",
    "x" * 51,
    "y" * 101,
]
ORDER_TIMES = [
    "12:00 AM, March 01 2024",
    "12:00 PM, March 1 2024",
    "11:59 PM, February 29 2024",
    "02:30 AM, March 10 2024",
    "2:30  am,\xa0march 10\t2024 ",
    "1:5 pm, NOVEMBER 5 2023",
    "01:30 AM, November 05 2023",
    "09:05 PM, December 31 2023",
    "09:05 PM, January 07 2024",
    "10:00 AM, February 26 2024",
    "11:59 PM, March 03 2024",
    "12:00 AM, March 04 2024",
    "06:00 PM, March 20 2024",
    "06:00 PM, October 10 1582",
    "06:00 PM, January 01 9999",
]
BAD_ORDER_TIMES = [
    "00:10 AM, March 01 2024",
    "13:10 PM, March 01 2024",
    "01:60 PM, March 01 2024",
    "soon",
    "1:05 PM, Sep 4 2024",
    "1:05 PM, February 30 2024",
    "001:05 PM, March 4 2024",
    "1:05 PM, March 4 0000",
    "1:05PM, March 4 2024",
]
BAD_EVENT_TIMES = [
    "2024-02-30",
    "2024-03-10 24:00:00",
    "2024-03-10 10:00:60",
    "2024-03-10 10:00",
    "2024-3-1",
    "2024-03-10Z",
    "2024-03-10 10:00:00.1234567",
    "0000-01-01",
    "1706745600000",
    "pending",
]
STATUSES = ["Delivered", "Rejected", " TIMED OUT\n", "cancelled"]
ANSWERS = [
    "Strongly agree",
    "Strongly Agree",
    "Agree",
    " Agree",
    "Disagree",
    " YES ",
    "1",
    "1.0",
    "Strongly disagree",
    "tRuE",
    "yeſ",
]
CSV_SYNTAX = [",", ",", "\n", "\r\n", "\r", '"', '""', "\\", " ", "a", "5", "NA", "é"]
DISTANCES = [
    "3km",
    "<1km",
    "2.5 KM",
    "500m",
    "1-2km",
    "far",
    "1.2.3",
    ".",
    "9" * 13,
    "0.0000005",
]
LINES = [
    "1 x Rice",
    "2 x Tea",
    "3 x Salt, Pepper Pie",
    "1 x Box 6 x 6",
    "1 x  Rice ",
    "1 x rice",
    "0 x Bun",
    "1234567 x Feast",
    "2 x ",
    "1 X Soup",
    "4 x Dal\nFry",
]
SUMMARIES = [
    "good",
    "Good",
    "good ",
    "not good",
    "NOT, bad!",
    "not not good",
    "no\ngood",
    "never bad, good",
    "knot good",
    "goodé bad",
    "a box",
    " ",
    "good " * 300 + "not bad",
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    updates = _add_duplicates_and_positions(
        rng, "update_seq", [_make_order(rng, 260) for _ in range(200)]
    )
    return {
        "raw_orders": _add_duplicates_and_positions(
            rng, "src_pos", [_make_order(rng, 200) for _ in range(500)]
        ),
        "raw_order_updates": updates + rng.choices(updates, k=30),
        "raw_app_events": _add_duplicates_and_positions(
            rng, "src_pos", [_make_event(rng) for _ in range(900)]
        ),
        "raw_reviews": _add_duplicates_and_positions(
            rng, "src_pos", [_make_review(rng) for _ in range(400)]
        ),
        "raw_survey": _add_duplicates_and_positions(
            rng, "src_pos", [_make_response(rng) for _ in range(200)]
        ),
        "landing_files": _add_duplicates_and_positions(
            rng, "file_id", _make_uploads(rng)
        ),
    }


def _add_duplicates_and_positions(
    rng: random.Random, position_col: str, records: list[dict]
) -> list[dict]:
    """Add duplicates, export dates, and positions that are clustered, sparse and out of order."""
    records = records + rng.choices(records, k=len(records) // 5)
    positions = [-(2**62), 2**62, *rng.sample(range(-50, 5000), len(records) - 2)]
    export_dates = [
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 12),
        date(2024, 3, 13),
    ]
    return [
        record
        | {
            position_col: position,
            "export_date": rng.choices(export_dates, [1, 9, 9, 9])[0],
        }
        for record, position in zip(records, positions)
    ]


def _pick_weighted(
    rng: random.Random, common_values: list, rare_values: list = MISSING
):
    return rng.choice(common_values if rng.random() < 0.9 else rare_values + MISSING)


def _make_order(rng: random.Random, num_ids: int) -> dict:
    record = {
        field.name: _pick_weighted(rng, NUMBERS if field.kind.is_number else TEXTS)
        for field in ORDERS.fields
        if rng.random() < 0.3 or field.name in ("total", "kpt_duration")
    }
    restaurant = rng.choice([1, rng.randrange(25)])
    return record | {
        "order_id": _pick_weighted(
            rng, [str(rng.randrange(num_ids))] * 5 + ["7"], ["007", "7.0", "z" * 101]
        ),
        "restaurant_id": _pick_weighted(rng, [f"r{restaurant}"], [" r1", "R1"]),
        "restaurant_name": _pick_weighted(
            rng, [f"Inn {restaurant}", f" INN {restaurant + 1}"], TEXTS
        ),
        "subzone": _pick_weighted(rng, ["North", "north ", "South"], [" "]),
        "city": _pick_weighted(rng, ["Alba", "\tAlba", "Brig"]),
        "customer_id": _pick_weighted(
            rng, ["hot", f"c{rng.randrange(60)}"], ["c" * 96, "c" * 97]
        ),
        "order_placed_at": _pick_weighted(rng, ORDER_TIMES, BAD_ORDER_TIMES),
        "order_status": _pick_weighted(rng, STATUSES, TEXTS),
        "distance_text": _pick_weighted(rng, DISTANCES),
        "items_in_order": _pick_weighted(
            rng, [", ".join(rng.choices(LINES, k=rng.randrange(1, 8)))]
        ),
    }


def _make_event(rng: random.Random) -> dict:
    # A 30-minute grid across a DST transition produces ties and gaps of exactly 30 and 60 minutes.
    event_ts = datetime(2024, 3, 9, 1) + timedelta(
        minutes=30 * rng.randrange(110), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    ts_variants = [
        str(event_ts),
        f"{event_ts.isoformat()}Z",
        f" {event_ts}-05:00\n",
        str(event_ts.date()),
    ]
    event_types = [
        "product_view",
        "product_view",
        "add_to_cart",
        "purchase",
        " purchase\t",
        "click",
    ]
    return {
        "user_id": _pick_weighted(
            rng, ["kiosk", f"u{rng.randrange(12)}"], ["u1 ", "w" * 51]
        ),
        "session_id": _pick_weighted(rng, ["1", "1.0", " 1", "2", "1.5"], NUMBERS),
        "event_ts": _pick_weighted(
            rng, ts_variants, [*BAD_EVENT_TIMES, "1969-12-31 23:45:00"]
        ),
        "event_type": _pick_weighted(rng, event_types, ["Purchase", " nan ", " "]),
        "product_id": _pick_weighted(
            rng, ["p0", " p0", f"p{rng.randrange(9)}"], [" nan", " "]
        ),
        "amount": _pick_weighted(rng, NUMBERS),
        "outcome": _pick_weighted(rng, MISSING, TEXTS),
    }


def _make_review(rng: random.Random) -> dict:
    timestamps = [
        "1709251199",
        "1709251200",
        " 1709251200",
        "0",
        "9999999999",
        "1700000000",
    ]
    return {
        "product_id": f"p{rng.randrange(3)}",
        "user_id": _pick_weighted(
            rng, ["hot", f"a{rng.randrange(30)}"], ["a" * 46, "a" * 47]
        ),
        "score": _pick_weighted(rng, ["1", "2", "4", "5", "5.0", "4.5"], NUMBERS),
        "review_time": _pick_weighted(rng, timestamps, ["17000000000", "-5", "1.7e9"]),
        "summary": _pick_weighted(rng, SUMMARIES),
        "review_text": _pick_weighted(
            rng, ["The parcel came late.<br />", "Sweet jam, sweet tea", "of"]
        ),
    }


def _make_response(rng: random.Random) -> dict:
    return {
        field.name: (
            _pick_weighted(rng, NUMBERS[:19], NUMBERS)
            if field.kind.is_number
            else _pick_weighted(rng, ANSWERS, TEXTS)
        )
        for field in SURVEY.fields
    }


def _make_uploads(rng: random.Random) -> list[dict]:
    """Build valid and malformed files across all subjects, plus files with fuzzed CSV bodies."""
    files = [
        upload(
            "orders",
            to_csv_bytes(ORDERS, [order(None, instructions=text) for text in TEXTS]),
        ),
        upload(
            "orders",
            b"\xef\xbb\xbf"
            + to_csv_bytes(ORDERS, [order(None)], lineterminator="\r\n"),
        ),
        upload("survey", to_csv_bytes(SURVEY, [response(), response(age="old")])),
        upload("survey", to_csv_bytes(SURVEY, []).replace(b"category ", b"category")),
        upload("Orders", to_csv_bytes(ORDERS, [])),
        *(
            upload("events", data)
            for data in (b"", b"\n\r\n", b"\xef\xbb\xbf", b'"', b"\xff")
        ),
        upload("reviews", b"\xef\xbb\xbf" + to_csv_bytes(REVIEWS, [])),
    ]
    for _ in range(400):
        layout = rng.choice([EVENTS, REVIEWS])
        extra_headers = rng.sample(["Extra", "", layout.headers[0]], rng.randrange(3))
        headers = layout.headers + extra_headers
        rng.shuffle(headers)
        header_line = ",".join(
            rng.choice([header, f'"{header}"']) for header in headers
        ).encode()
        body = "".join(rng.choices(CSV_SYNTAX, k=rng.randrange(25))).encode()
        files.append(
            upload(
                layout.subject, rng.choice([b"", b"\n"]) + header_line + b"\n" + body
            )
        )
    return files
