"""Simple, unoptimized reference implementations of logic that SQL cannot express."""

from collections import Counter

from starmart.functions.text import MISSING_TOKENS
from starmart.model.layouts import SUBJECT_LAYOUTS
from tests.samples import read_records

LAYOUTS = {layout.subject: layout for layout in SUBJECT_LAYOUTS}


def page_rank(weights: dict[tuple[str, str], int], iterations: int) -> dict[str, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records character by character. Return None on an unclosed quote."""
    records = []
    fields = []
    value = ""
    state = "between records"
    for index, character in enumerate(text):
        if state == "quoted":
            state = "after quote" if character == '"' else state
            value += "" if character == '"' else character
        elif character == '"' and state != "plain":
            value += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            fields = [*fields, value]
            value = ""
            state = "between fields"
        elif character == "\n":
            records += [] if state == "between records" else [[*fields, value]]
            fields, value, state = [], "", "between records"
        elif text[index : index + 2] != "\r\n":
            value, state = value + character, "plain"
    if state == "quoted":
        return None
    return records + ([] if state == "between records" else [[*fields, value]])


def read_upload(subject: str, content: bytes) -> tuple[str, list[dict]]:
    """Return a file's validation status and, if the status is "ok", its records."""
    if subject not in LAYOUTS:
        return "unknown_subject", []
    layout = LAYOUTS[subject]
    try:
        rows = parse_csv(
            content.decode("latin-1" if subject == "reviews" else "utf-8-sig")
        )
    except UnicodeDecodeError:
        return "bad_encoding", []
    if not rows:
        return "open_quote" if rows is None else "empty", []
    header, *rows = rows
    if not set(layout.headers) <= set(header):
        return "missing_header", []
    if any(len(row) > len(header) for row in rows):
        return "long_record", []
    column_indexes = {field.name: header.index(field.header) for field in layout.fields}
    records = []
    for row in rows:
        non_missing = {
            index: text for index, text in enumerate(row) if text not in MISSING_TOKENS
        }
        records.append(
            {name: non_missing.get(index) for name, index in column_indexes.items()}
        )
    return "ok", records


def read_uploaded_records(data_dir: str, subject: str) -> list[dict]:
    """Return the records from a subject's valid files, in upload order."""
    files = sorted(
        read_records(data_dir, "landing_files"), key=lambda file: file["file_id"]
    )
    return [
        {"file_id": file["file_id"], "record_no": record_no} | record
        for file in files
        if file["subject"] == subject
        for record_no, record in enumerate(
            read_upload(subject, file["file_bytes"])[1], start=1
        )
    ]
