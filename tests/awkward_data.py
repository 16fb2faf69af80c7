"""Small synthetic input tables in which nearly every row is an edge case.

They cover skewed and null keys, malformed IDs, NaN, ties, duplicates, labels other than 0 and 1,
all-null training columns, and ``seq`` values that are negative, very large and out of order.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from math import nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from innpick.schema import (
    ID_COLUMNS,
    LABEL,
    OFFER_TYPES,
    TABLE_TYPES,
    UNLABELLED_OFFER_TYPES,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_IDS = (None, "", "x_0", " room_007", "ROOM_7_9", "_7", "R_999999999999999999")
MALFORMED_IDS = (
    "ROOM",
    "7",
    "ROOM_",
    "ROOM__7",
    "ROOM_-7",
    "ROOM_7 ",
    "ROOM_7\n",
    "ROOM_７",
)
EDGE_CASE_NUMBERS = (
    "1,280",
    "320d",
    "2E+1",
    "007",
    "-0",
    "1.",
    ".5",
    "+1",
    " 1",
    "1234567890",
    "null",
)
SCORES = (None, nan, 0.0, -0.0, 0.25, 0.5, 0.5, 0.75, 1.0)


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int) -> None:
    rng = Random(seed)
    tables = {
        "train_offers": _offers(
            rng, 400, ("user_roomservice_4_5ratio_1week", "star_lastord")
        ),
        "test_offers": _offers(rng, 150, ("user_stdprice",)),
        "offer_lines": _lines(rng),
        "offer_scores": _scores(rng),
        "holdout_scores": _random_holdout_scores(rng),
        "draft_picks": _random_draft_picks(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def _with_seq(rng: Random, rows: list[dict]) -> list[dict]:
    seq = -50
    for index, row in enumerate(rows):
        seq += 2**60 if index == len(rows) // 2 else rng.choice((1, 1, 1, 7, 10**6))
        row["seq"] = seq
    return rows


def _random_id(rng: Random, prefix: str) -> str | None:
    draw = rng.random()
    if draw < 0.02:
        return rng.choice(MALFORMED_IDS)
    if draw < 0.15:
        return rng.choice(EDGE_CASE_IDS)
    return f"{prefix}_{7 if draw < 0.5 else rng.randrange(40)}"


def _random_offer(rng: Random) -> dict:
    generators = {
        "int": lambda: rng.choice((None, 0, 0, 1, 1, 2, 3, 4, 5, 10, -1)),
        "double": lambda: rng.choice(
            (None, nan, 0.0, -1.0, 50.0, rng.randrange(1600) / 4)
        ),
        "string": lambda: _random_id(rng, "ID"),
    }
    offer = {name: generators[dtype]() for name, dtype in OFFER_TYPES.items()}
    return {**offer, LABEL: rng.choice((0, 0, 0, 1, None, 2))}


def _offers(rng: Random, n_rows: int, null_columns: tuple[str, ...]) -> list[dict]:
    rows = [
        {**_random_offer(rng), **dict.fromkeys(null_columns)} for _ in range(n_rows)
    ]
    for row in rows[: n_rows // 2]:
        row["return_lastord"] = None
    for row in rows[5:]:
        row["user_avgpromotion"] = nan
    return _with_seq(rng, rows + [dict(row) for row in rng.sample(rows, 11)])


def _lines(rng: Random) -> list[dict]:
    labelled = list(OFFER_TYPES)
    unlabelled = list(UNLABELLED_OFFER_TYPES)
    headers = {
        "train_plain.txt": labelled,
        "train_shuffled.txt": rng.sample([*labelled, "remark"], len(labelled) + 1),
        "train_twice.txt": [*labelled, "star"],
        "train_without_label.txt": unlabelled,
        "train_blank_header.txt": [""],
        "test_plain.txt": unlabelled,
        "test_with_label.txt": labelled,
        "Train_other.txt": labelled,
    }
    rows = []
    for file_name, header in headers.items():
        ending = rng.choice(("", "\r"))
        lines = ["\t".join(_cells(rng, header)) for _ in range(30)]
        lines += ["", "\r", "\t".join(header), lines[0], lines[1] + "\t", lines[2][:40]]
        rows += [
            {"file_name": file_name, "line": x + ending}
            for x in ["\t".join(header), *lines]
        ]
    return _with_seq(rng, rows)


def _cells(rng: Random, header: list[str]) -> list[str]:
    offer = _random_offer(rng)
    null_markers = ("", "NULL", "NA", "N/A", "NaN")
    cells = [offer.get(name, '"备注') for name in header]
    cells = [
        rng.choice(null_markers) if cell is None else str(cell).strip("\n")
        for cell in cells
    ]
    if rng.random() < 0.4:
        cells[rng.randrange(len(cells))] = rng.choice(EDGE_CASE_NUMBERS)
    if header[-1] not in ID_COLUMNS and rng.random() < 0.1:
        cells[-1] = "x"
    return cells


def _random_order_number(rng: Random) -> int:
    return 0 if rng.random() < 0.34 else rng.randrange(1, 40)


def _scores(rng: Random) -> list[dict]:
    start = datetime(2024, 3, 4)
    rows = [
        {
            "batch_no": rng.choice((-1, 2, 10)),
            "scored_at": start
            + timedelta(
                minutes=15 * rng.randrange(24), microseconds=rng.choice((0, 0, 1))
            ),
            "orderid": _random_order_number(rng),
            "roomid": rng.randrange(5),
            "score": rng.choice(SCORES),
        }
        for _ in range(200)
    ]
    rows = _with_seq(rng, rows)
    return rows + rng.sample(rows, 20) + [rows[0]] * 100


def _random_holdout_scores(rng: Random) -> list[dict]:
    rows = [
        {
            "trial_no": rng.choice((1, 1, 5, 7)),
            "orderid": _random_order_number(rng),
            "score": rng.choice((*SCORES, rng.random())),
            "orderlabel": rng.choice((0, 0, 1, None, 2)),
        }
        for _ in range(400)
    ]
    rows += [{**row, "trial_no": 2} for row in rows if row["trial_no"] == 1]
    rows += [{"trial_no": 8, "orderid": 1, "score": nan, "orderlabel": None}]
    rows += [{"trial_no": 9, "orderid": 1, "score": 0.5, "orderlabel": 0}]
    return _with_seq(rng, rows)


def _random_draft_picks(rng: Random) -> list[dict]:
    raw_ids = (
        "",
        " ORDER_1",
        "order_1",
        "ORDER_01",
        "a,b",
        'say "x"',
        "two\nlines",
        "orderid",
        "\\",
    )
    rows = [
        {"orderid": f"ORDER_{rng.randrange(20, 60)}", "predict_roomid": f"ROOM_{n % 7}"}
        for n in range(60)
    ]
    rows += [
        {"orderid": raw_id, "predict_roomid": rng.choice(raw_ids)}
        for raw_id in raw_ids * 2
    ]
    return _with_seq(rng, rows)
