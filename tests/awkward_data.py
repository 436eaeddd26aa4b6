"""Generate a small dataset covering the edge cases that the table specifications allow.

All of it is synthetic test data, including the corrupted files and messages.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from math import inf, nan, sin
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from sondeline.schema import CURVES, MEASUREMENT_COLUMNS
from sondeline.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 2, 28, 21, tzinfo=UTC)

SKEWED_WELL = "busy"
EDGE_CASE_NAMES = [
    "",
    " a b ",
    "Brønn/7%2F",
    "x=1@2~*+",
    "😀",
    "\uffee",
    "007",
    "unknown",
    "line\nbreak",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TYPICAL_READINGS = dict(
    zip(CURVES, (70, 1.8, 80, 0, 140, 2, 3, 25, 2.5, 1, 2.4, 20, 0.01))
)
_EDGE_CASE_VALUES = [
    None,
    nan,
    inf,
    -inf,
    -999.25,
    -999.25,
    0.0,
    -0.0,
    -3.0,
    -9999.0,
    4096.5,
]
_EDGE_CASE_DEPTHS = [
    None,
    nan,
    inf,
    -inf,
    -999.25,
    0.0,
    -0.0,
    -64.0,
    -0.75,
    0.25,
    7500.0,
    11000.0,
    8e4,
]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the schema of the input table ``name``."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    samples = _generate_samples(rng)
    well_ids = sorted({row["well_id"] for row in samples})
    return {
        "log_samples": samples,
        "log_messages": _generate_messages(rng, samples),
        "las_files": _generate_las_files(rng, samples),
        "page_requests": _generate_page_requests(rng, samples),
        "wells": _generate_wells(rng, well_ids),
        "formation_tops": _generate_formation_tops(rng, samples),
        "core_plugs": _generate_core_plugs(rng, samples),
        "well_paths": _generate_survey_stations(rng, well_ids),
        "curve_catalog": [
            dict(curve="dgrc", track_slot=2, overlay_scale="linear", overlay_hi=100.0),
            dict(curve="caliper", track_slot=1, descr="Not a curve of ours"),
            dict(curve="btsflag", track_slot=1, track_no=9, unit=""),
            dict(
                curve="r39p",
                track_slot=1,
                track_no=2,
                descr="Deep resistivity",
                unit="ohm·m",
            ),
            dict(
                curve="r15p",
                track_slot=1,
                track_no=2,
                descr="Resistivity",
                line_style="dash",
            ),
            dict(curve="tnps", track_slot=3, overlay_lo=19.0),
            dict(curve="depth", track_slot=4),
            dict(curve="btcs", track_slot=5, descr="P slowness"),
            dict(curve="btcss", track_slot=6, descr="slowness of S"),
            dict(curve="btvpvs", track_slot=7, descr="Slowness ratio"),
        ],
        "track_axes": [
            dict(track_no=1, axis_scale="linear", axis_lo=0.0, axis_hi=50.0),
            dict(track_no=2, axis_scale="log", axis_lo=0.0, axis_hi=1000.0),
        ],
    }


def _to_float32(value: float | None) -> float | None:
    return None if value is None else float(np.float32(value))


def _generate_well_samples(
    rng: random.Random, well_id: str, depths: list[float | None]
) -> list[dict]:
    rows, timestamp, seq, faults = [], START, rng.choice([-5, 0, 2**40]), {}
    for depth in depths:
        seq += rng.choice([1, 1, 1, 3])
        [gap_seconds] = rng.choices([0, 7, 90, 1800, 150_000], [30, 40, 28, 2, 0.1])
        timestamp += timedelta(seconds=gap_seconds)
        safe_depth = depth if depth is not None and abs(depth) < 1e6 else 0
        scale = 1 + 0.4 * sin(safe_depth / 7) + 0.2 * sin(safe_depth / 1.3)
        row = {
            c: baseline * scale * rng.uniform(0.9, 1.1)
            for c, baseline in _TYPICAL_READINGS.items()
        }
        row |= {c: rng.choice(_EDGE_CASE_VALUES) for c in CURVES if rng.random() < 0.04}
        if rng.random() < 0.02:
            fault = (rng.choice(_EDGE_CASE_VALUES), seq + rng.choice([14, 300]))
            faults[rng.choice(CURVES)] = fault
        row |= {
            curve: value for curve, (value, end_seq) in faults.items() if seq < end_seq
        }
        if rng.random() < 0.02:
            row |= {"r09p": 2.0, "r39p": -2.0}
        row = {
            name: _to_float32(value) for name, value in (row | {"depth": depth}).items()
        }
        if rows and rng.random() < 0.05:
            row = rng.choice(rows[-20:])
        delay = (
            timedelta(days=1, milliseconds=250) if rng.random() < 0.01 else timedelta(0)
        )
        row = row | {"well_id": well_id, "seq": seq, "ingested_at": timestamp + delay}
        rows += [row] * rng.choices([1, 2, 3], [92, 6, 2])[0]
    return rows


def _generate_samples(rng: random.Random) -> list[dict]:
    def generate_depths(
        top: float, steps: list[float], size: int
    ) -> list[float | None]:
        depths = top + np.cumsum(rng.choices(steps, k=size))
        return [
            rng.choice(_EDGE_CASE_DEPTHS[:-2]) if rng.random() < 0.02 else d
            for d in depths
        ]

    well_depths = {
        SKEWED_WELL: generate_depths(7440, [0, 0.1, 0.125, 0.125, 0.25, 0.5], 2600),
        "stationary": generate_depths(7990, [0.5], 20)
        + [8000.0] * 1200
        + generate_depths(8000, [0.5], 30),
        "sparse": generate_depths(7000, [0.5, 2, 2.5, 5, 40, 64, 130], 160),
        "shallow5": generate_depths(-70, [0.5] * 9 + [2, 2.5], 250),
        "extreme": [
            *_EDGE_CASE_DEPTHS,
            3e38,
            2e38,
            -3e38,
            1e19,
            1e-40,
            -1e-40,
            11000.5,
            7499.5,
        ],
        "single": [9000.0],
        "depthless": [None, nan, -999.25],
    }
    well_depths |= {
        name: generate_depths(10_960, [0.5], 90) for name in EDGE_CASE_NAMES
    }
    rows = [
        row
        for well_id, depths in well_depths.items()
        for row in _generate_well_samples(rng, well_id, depths)
    ]
    rows.append(
        {
            "well_id": "blank",
            "seq": 1,
            "ingested_at": START,
            **dict.fromkeys(MEASUREMENT_COLUMNS),
        }
    )
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random, samples: list[dict]) -> list[dict]:
    def mutate_payload(text: str) -> bytes | None:
        variants = [
            text[:-9],
            text + " trailing",
            text + text,
            f"[{text}]",
            f" \n{text}\r\n\t",
            text.replace('"', "'"),
            text.replace('"dgrc"', '"DGRC"'),
            text.replace('"tnps"', '"tnps": "NaN", "was"'),
            text.replace('"btcs"', '"btcs": "1.5", "e\\"nd": {"depth": [1]}, "end"'),
            text.replace('"r15p"', '"r15p": [2], "flawed": true, " depth"'),
            text.replace('"r09p"', '"r09p": 1e39, "note": "Ø }", "note": 1, ""'),
            text.replace('"ewxt"', '"ewxt": true, "x"')[:-1] + ', "y": 1.}',
            "{}",
            " { } ",
            "42",
            "null",
            " ",
            "",
        ]
        invalid_utf8 = text.encode()[:-1] + b', "note": "\xff"}'
        return rng.choice(
            [*(variant.encode() for variant in variants), invalid_utf8, None]
        )

    messages = []
    offsets = [count(2**33, 3), count(0), count(5, 2)]
    for sample in rng.choices(samples, k=2200):
        text = json.dumps({name: sample[name] for name in MEASUREMENT_COLUMNS})
        lag_seconds = rng.choice([0, 0, 0.0005, 12.25, 1800, 3600, 3600.001, -1])
        message = {
            "topic": rng.choices(["well_logs", "other"], [20, 1])[0],
            "msg_partition": len(sample["well_id"]) % 3,
            "msg_time": sample["ingested_at"] - timedelta(seconds=lag_seconds),
            "msg_key": None if rng.random() < 0.03 else sample["well_id"].encode(),
            "msg_value": mutate_payload(text) if rng.random() < 0.2 else text.encode(),
        }
        if messages and rng.random() < 0.1:
            message = rng.choice(messages)
        messages.append(
            message | {"msg_offset": next(offsets[message["msg_partition"]])}
        )
    rng.shuffle(messages)
    return messages


def _generate_las_files(rng: random.Random, samples: list[dict]) -> list[dict]:
    readings = "75 1.75 80 0 140 2 3 1 2.5 0.5 2.25 18"
    curve_lines = "\n".join(f"{name.upper()} .U : x" for name in ("dept", *CURVES))
    skewed_rows = sorted(
        (row["depth"], row["dgrc"] or 0.0)
        for row in samples
        if row["well_id"] == SKEWED_WELL and 7000 < (row["depth"] or 0) < 9000
    )

    def format_rows(rows: list[tuple], depth_shift: float) -> str:
        return "\n".join(
            f"{depth + depth_shift} {gamma} {readings}" for depth, gamma in rows
        )

    def build_section(top: float, base: float) -> str:
        return f"~A\n{base} 1 {readings}\n{top} 1 {readings}"

    edge_case_lines = [
        f"8300 {readings} 0",
        "# comment",
        "",
        f"\t8300.5\u00a0{readings}\u20030\u3000\r",
        f"8301 {readings}",
        f"8301.5 {readings} 0 9",
        f"8302 {readings} 0 x",
        "~Other",
        "~A again",
        f"8304 {readings} 0 # note",
        f"8305\u2028{readings}\x85 1\x0c",
        *(
            f"83{i}9 {readings} {t}"
            for i, t in enumerate("1d 0x1p3 1_0 . 1e ٣ ınf 1,5 --1".split())
        ),
        *(
            f"84{i}9 {readings} {t}"
            for i, t in enumerate("nan -NaN +INF -Infinity".split())
        ),
        *(f"85{i}9 {readings} {t}" for i, t in enumerate("+2. .5 1E39".split())),
        *(
            f"{depth} 1 {readings}"
            for depth in ("nan", "inf", "-999.25", "-999.25001", "1e39", "-0")
        ),
    ]
    texts = [
        "",
        "~A",
        "~V\nVERS. 2.0 : only a header\n",
        f"8000 1 {readings}\r8000.5 2 {readings}\r",
        f"~V\nA.B 1 : lower-case marker\n~a\n8100 1 {readings}",
        f"~V\n1 {readings} 0\n#~A\n~C\n{curve_lines}\n \u2003~ASCII x\n"
        + "\n".join(edge_case_lines),
        "X.Y 1 : before any section\n~w\n time .hh:mm 01:59:00 : Start: of run\n.:\nno dot: here\n"
        "colon: before.dot\n#A.B : c\n\nå.°C\u00a0 5 \u2028 6 :\n~\nA.B : c\n~O\nA.B : c\n~P.x:\n"
        "a.b.c:d\n~A",
        "~W\nNULLS. 5 :\n null . -9999.00 : x\nNULL. 1 :\n"
        "~Curves\n#X.\nTNPS\n\nDept.M\ntnps.\nROP.\n~C\nDGRC.\n"
        "~A\n1 8000 3 4\n-9999 8000.5 3 4\n-999.25 -9999.0 3 4\n1 2 3\n1 2 3 4 5\n1 2 3 x",
        f"~W\nNULL. none :\n~C\n{curve_lines}\nROP.\n~A\n8000 -999.25 {readings} 1",
        f"~V\nWRAP. YES : y\n~A\n8000\n1 {readings} 8001\n# c\n\nx\n{readings}\n"
        f"8002 3\n{readings} 8003 4",
        f"~V\nWRAP. NO : YES\n~A\n8000\n1 {readings}",
        build_section(100, 200),
        build_section(100, 200).replace(" ", " \t").replace("\n", " \r\n#\r\n"),
        build_section(200, 210),
        build_section(120, 130),
        build_section(210.5, 700),
        build_section(600, 650),
        build_section(900, 900),
        f"~W\nWELL. {SKEWED_WELL} :\nSTRT.M 960 :\nSTRT.M 1 :\nSTOP.M 1d :\n{build_section(950, 960)}",
        f"~W\nSTOP.M 940 :\n{build_section(950, 960)}",
    ]
    files = [
        (well_id, text)
        for text in texts
        for well_id in (SKEWED_WELL, rng.choice(EDGE_CASE_NAMES))
    ]
    files += [(name, build_section(8000, 8001)) for name in EDGE_CASE_NAMES]
    files += [
        (SKEWED_WELL, "~A\n" + format_rows(skewed_rows[:2048], 1.5)),
        (SKEWED_WELL, format_rows(skewed_rows[900:], -4)),
    ]
    file_ids = rng.sample(range(-5, 100), len(files) - 1) + [2**62]
    return [
        {
            "file_id": file_id,
            "well_id": well_id,
            "file_name": "same name.las",
            "delivered_at": START + timedelta(hours=rng.choice([0, 0, 3, 40, 70])),
            "las_text": text,
        }
        for file_id, (well_id, text) in zip(file_ids, files)
    ]


def _jitter_depth(rng: random.Random, sample: dict) -> float | None:
    if sample["depth"] is None or rng.random() < 0.1:
        return rng.choice(_EDGE_CASE_DEPTHS)
    return sample["depth"] + rng.choice([0, 0, 0.0625, 0.25, -0.5, 0.5, 0.51, -3])


def _generate_page_requests(rng: random.Random, samples: list[dict]) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "well_id": rng.choices([sample["well_id"], "absent"], [20, 1])[0],
            "requested_at": START + timedelta(hours=rng.choice([0, 4, 4, 30, 60, 900])),
            "last_depth": rng.choice(
                [None, _jitter_depth(rng, sample), _jitter_depth(rng, sample)]
            ),
        }
        for request_id, sample in enumerate(rng.choices(samples, k=300))
    ]


def _generate_wells(rng: random.Random, well_ids: list[str]) -> list[dict]:
    coords = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (3000.0, 4000.0),
        (-5000.0, 0.0),
        (None, 1.0),
        (nan, inf),
    ]
    coords += [(rng.uniform(-6e3, 6e3), rng.uniform(-6e3, 6e3)) for _ in range(6)]
    registered_ids = [well_id for well_id in well_ids if well_id != "sparse"]
    return [
        {
            "well_id": well_id,
            "field_name": rng.choice(["North", "North", "north", "unknown", "*", None]),
            "operator_name": rng.choice(["Ås", "*", None]),
            **dict(zip(("east_m", "north_m"), rng.choice(coords))),
        }
        for well_id in [*registered_ids, *(f"planned{i}" for i in range(25))]
    ]


def _generate_formation_tops(rng: random.Random, samples: list[dict]) -> list[dict]:
    picks = []
    for sample in rng.choices(samples, k=120):
        pick = {"well_id": sample["well_id"], "top_depth": _jitter_depth(rng, sample)}
        for _ in range(rng.choice([1, 1, 2])):
            name = rng.choice(
                ["Chalk", " chalk ", "SAND", "sand\t", "Salt", "Marl", ""]
            )
            picked_at = START + timedelta(days=rng.choice([0, 1]))
            picks.append(
                pick
                | {"pick_id": len(picks), "formation": name, "picked_at": picked_at}
            )
    return picks


def _generate_core_plugs(rng: random.Random, samples: list[dict]) -> list[dict]:
    return [
        {
            "plug_id": plug_id,
            "well_id": rng.choices([sample["well_id"], "absent"], [20, 1])[0],
            "plug_depth": _jitter_depth(rng, sample),
            "lithology": rng.choice(["shale", " Shale", "sand'stone", "", "  ", None]),
            "core_porosity": rng.choice([0.0, 0.12, 0.3, 1.0, 18.0, -0.1, nan, None]),
        }
        for plug_id, sample in enumerate(rng.choices(samples, k=400))
    ]


def _generate_survey_stations(rng: random.Random, well_ids: list[str]) -> list[dict]:
    missing_values = [None, nan, inf, -999.25]
    return [
        {
            "station_id": station_id,
            "well_id": rng.choice([SKEWED_WELL, rng.choice(well_ids[2:])]),
            "measured_depth": rng.choice([*_EDGE_CASE_DEPTHS, *range(7000, 9000, 125)]),
            "inclination": rng.choice(
                [*missing_values, -1.0, 181.0, *[0.0, 30.0, 90.0, 180.0] * 4]
            ),
            "azimuth": rng.choice(
                [*missing_values, *[0.0, 360.0, 180.0, -90.0, 270.0, 10.0] * 3]
            ),
            "surveyed_at": START + timedelta(days=rng.choice([0, 1])),
        }
        for station_id in range(300)
    ]
