"""Small test tables covering the edge cases that the schemas allow.

All data is synthetic, including the malformed text and corrupt files. The tables are skewed: a
single user, farm or scene accounts for about a third of the rows in its table.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.images import geotiff, random_samples
from tillframe.sources.schemas import TABLES

# DST transition: clocks in Madrid jumped from 02:00 to 03:00 on this date.
START_TIME = datetime(2025, 3, 30, 1, 40)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "north",
    "North ",
    "Cañada",
    "Cañada",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines\r\n",
    "～",
    "\U0001f33e",
    "x" * 2000,
]
NON_FINITE_VALUES = [None, nan, inf, -inf]


def timestamp_at(seconds):
    """Return ``START_TIME`` offset by the given number of seconds."""
    return START_TIME + timedelta(seconds=seconds)


def make_transaction(
    txn_id, seconds, user="u", amount=1.0, region="North", product="p", arrived=None
):
    """Build a ``shop_transactions`` row. ``arrived`` defaults to the event time."""
    ts = None if seconds is None else timestamp_at(seconds)
    return (
        txn_id,
        ts,
        user,
        product,
        amount,
        region,
        timestamp_at(seconds if arrived is None else arrived),
    )


def write_rows(path, table_name, rows):
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(TABLES[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(folder, **tables):
    """Write every declared table to ``folder``. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def make_all_tables():
    """Return the test rows for every table, keyed by table name."""
    return {
        "shop_transactions": sales(),
        "txn_records": make_records(),
        "txn_messages": make_messages(),
        "plots": make_plots(),
        "planned_plots": planned_plots(),
        "scenes": make_scenes(),
        "pixels": make_pixels(),
        "orthophoto_files": [upload[:4] for upload in make_uploads()],
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def sales():
    rng = random.Random(1)
    rows = []
    for txn_id in range(900):
        seconds = rng.choice([0, 900, 1500, 2400]) + rng.randrange(61) * 5
        seconds += rng.choice([0, 0, 0, 0.000001, -0.000001, 0.5])
        user = "hot" if txn_id % 3 == 0 else f"user_{int(rng.expovariate(0.03))}"
        edge_amounts = [
            *NON_FINITE_VALUES,
            0.0,
            -0.0,
            -19.99,
            200.0,
            200.01,
            400.0,
            400.01,
            999999999.99,
        ]
        rows.append(
            make_transaction(
                txn_id,
                _maybe_edge_case(rng, seconds, [None], 0.03),
                user=_maybe_edge_case(rng, user, EDGE_CASE_STRINGS, 0.15),
                amount=_maybe_edge_case(
                    rng, rng.randrange(1000, 50001) / 100, edge_amounts, 0.25
                ),
                region=_maybe_edge_case(
                    rng,
                    rng.choice(["North", "North", "South"]),
                    EDGE_CASE_STRINGS,
                    0.15,
                ),
                product=_maybe_edge_case(
                    rng, f"prod_{rng.randrange(25)}", EDGE_CASE_STRINGS, 0.35
                ),
                arrived=int(seconds) + rng.choice([-1, 0, 0, 1, 2, 7, 40, 700, 90000]),
            )
        )
    rows += [
        make_transaction(1000 + n, 1205 + n, "unpriced", nan, "Nowhere")
        for n in range(6)
    ]
    rows += [
        make_transaction(1010 + n, 300 * n + (n > 2) / 1e6, "punctual")
        for n in range(5)
    ]
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 58, 500000)
    rows.append((1020, pre_epoch_ts, "hot", "p", 5.0, "North", timestamp_at(50)))
    rows += rng.sample(rows, 60) + [rows[7]] * 40
    rng.shuffle(rows)
    return rows


def make_records():
    rng = random.Random(2)
    edge_timestamps = [
        None,
        "",
        "2025-02-29T10:00:00",
        "2024-02-29T10:00:00",
        "2025-03-30T24:00:00",
        "2025-03-30T10:00:60",
        "2025-03-30 10:00:00",
        "2025-03-30T10:00:00Z",
        "2025-03-30T10:00:00\n",
        " 2025-03-30T10:00:00",
        "2025-03-30T10:00:00.",
        "2025-03-30T02:30:00.1",
        "2025-03-30T10:00:00.1234567",
        "0000-01-01T00:00:00",
        "٢٠٢٥-03-30T10:00:00",
    ]
    edge_amounts = [
        None,
        "",
        "1,5",
        "$4",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1.234",
        "NaN",
        " 1",
        "1\n",
        "-0",
    ]
    edge_amounts += ["007.5", "999999999999.99", "1000000000000", "٣"]
    return [
        (
            record_id,
            _maybe_edge_case(
                rng, 5 if record_id % 3 == 0 else rng.randrange(800, 1000), [None]
            ),
            _maybe_edge_case(
                rng, timestamp_at(record_id * 7.25).isoformat(), edge_timestamps, 0.3
            ),
            _maybe_edge_case(rng, "user_1", EDGE_CASE_STRINGS, 0.3),
            _maybe_edge_case(rng, "prod_1", EDGE_CASE_STRINGS, 0.3),
            _maybe_edge_case(rng, str(rng.randrange(50000) / 100), edge_amounts, 0.3),
            _maybe_edge_case(rng, "North", EDGE_CASE_STRINGS, 0.3),
            _maybe_edge_case(rng, f"till_{record_id % 4}.csv", EDGE_CASE_STRINGS[1:]),
        )
        for record_id in rng.sample(range(400), 400)
    ]


def make_messages():
    rng = random.Random(3)
    valid = '{"timestamp": "2025-03-30T02:15:00", "amount": 1.005}'
    payloads = [
        None,
        "",
        "null",
        "7",
        "[]",
        f"[{valid}]",
        "{}",
        valid[:-1],
        f"{valid} x",
        valid * 2,
    ]
    payloads += [
        f"{valid},{valid}",
        f"{valid}]",
        f" \n{valid}\t",
        valid.replace('"', "'"),
    ]
    payloads += [
        valid.replace("}", ",}"),
        valid.replace("amount", "Amount"),
        f'{{"sale": {valid}}}',
    ]
    payloads += [valid.replace("T", " "), valid.replace("amount", "\\u0061mount")]
    edge_amounts = [
        '"12"',
        "true",
        "null",
        "[1]",
        "{}",
        "NaN",
        "1e999",
        "01",
        "-2E2",
        "12",
    ]
    payloads += [valid.replace("1.005", amount) for amount in edge_amounts]
    for i in range(200):
        fields = {
            "timestamp": timestamp_at(i * 11.5).isoformat(),
            "user_id": rng.choice(EDGE_CASE_STRINGS),
            "product_id": "prod_1",
            "amount": rng.randrange(50000) / 100,
            "region": _maybe_edge_case(rng, "North", EDGE_CASE_STRINGS, 0.3),
            "client": {"region": "edge", "amount": 0},
        }
        sampled_fields = rng.sample(
            sorted(fields.items()), _maybe_edge_case(rng, 6, [5], 0.3)
        )
        indent = rng.choice([None, 2])
        payloads.append(
            json.dumps(dict(sampled_fields), indent=indent, ensure_ascii=i % 2)
        )
    # Add a burst of equal amounts to exercise the ranking tiebreakers: timestamp, then user.
    for i in range(20):
        fields = {"timestamp": timestamp_at(27 + i % 5).isoformat(), "amount": 900}
        payloads.append(json.dumps(fields | {"user_id": ("a", None, "B")[i % 3]}))
    rows = [
        (n // 3, n % 3, timestamp_at(n * 700), "key", payload)
        for n, payload in enumerate(payloads)
    ]
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    return rows


def _random_conditions(rng):
    ranges = [(800, 2000), (40, 80), (100, 300), (5, 12), (400, 900), (300, 700)]
    return [round(rng.uniform(low, high), 1) for low, high in ranges]


def make_plots():
    rng = random.Random(4)
    rows = []
    for plot_id in range(-20, 380):
        farm_id = (
            1
            if plot_id % 3 == 0
            else _maybe_edge_case(rng, 2 + int(rng.expovariate(0.15)), [None])
        )
        features = _random_conditions(rng)
        if farm_id == 2:
            features[2] = 180.1
        if farm_id == 3:
            features[3] = features[0] / 200
        weights = (0.017, 0.35, 0.12, 0.7, -0.026, -0.015)
        tch = sum(
            weight * value for weight, value in zip(weights, features)
        ) + rng.gauss(0, 3)
        values = [*features, 70.7 if farm_id == 4 else round(tch, 2)]
        rows.append(
            (
                plot_id,
                farm_id,
                *(
                    _maybe_edge_case(rng, value, NON_FINITE_VALUES, 0.02)
                    for value in values
                ),
            )
        )
    return [*rows, (999, 99, *[nan] * 7)]


def planned_plots():
    rng = random.Random(5)
    rows = []
    for plot_id in range(60):
        for revision in rng.sample(range(-1, 6), rng.randint(1, 3)):
            rows.append(
                (
                    plot_id,
                    revision,
                    (
                        1
                        if plot_id % 3 == 0
                        else _maybe_edge_case(rng, rng.randrange(2, 22), [None])
                    ),
                    *(
                        _maybe_edge_case(rng, value, NON_FINITE_VALUES, 0.05)
                        for value in _random_conditions(rng)
                    ),
                    _maybe_edge_case(
                        rng,
                        rng.randrange(380, 800, 10),
                        [*NON_FINITE_VALUES, 420, 419, -5],
                        0.25,
                    ),
                    _maybe_edge_case(
                        rng,
                        rng.randrange(1500, 9000) / 100,
                        [*NON_FINITE_VALUES, 0.0],
                        0.2,
                    ),
                    _maybe_edge_case(
                        rng,
                        rng.randrange(6, 14) / 4,
                        [*NON_FINITE_VALUES, 0.0, -0.5],
                        0.2,
                    ),
                    _maybe_edge_case(
                        rng,
                        rng.randrange(80, 180) / 4,
                        [*NON_FINITE_VALUES, 0.0, -4.0],
                        0.2,
                    ),
                )
            )
    rows.append((60, 1, 30, *_random_conditions(rng), 500, 0, 0, 0))
    rows += rng.sample(rows, 15)
    rng.shuffle(rows)
    return rows


def make_scenes():
    north_up = [100.25, 0.25, 0.0, 2.5, 0.0, -0.25]
    return [
        (1, "first.tif", "EPSG:32617", north_up, timestamp_at(0)),
        (
            2,
            "same time.tif",
            "EPSG:32617",
            [99.0, 0.5, 0.0, 3.0, 0.0, -0.5],
            timestamp_at(0),
        ),
        (
            3,
            'rotated "3".tif',
            "EPSG:32617",
            [100.0, 0.3, 0.04, 2.0, 0.05, -0.3],
            timestamp_at(-9000),
        ),
        (4, "other system.tif", "EPSG:32616", north_up, timestamp_at(5)),
        (5, "undated.tif", "EPSG:32617", north_up, None),
        (6, "no system.tif", None, north_up, timestamp_at(7)),
        (7, "short.tif", "EPSG:32617", north_up[:5], timestamp_at(8)),
        (
            8,
            "not finite.tif",
            "EPSG:32617",
            [nan, *north_up[1:5], inf],
            timestamp_at(9),
        ),
        (9, "hole.tif", "EPSG:32617", [None, *north_up[1:]], timestamp_at(10)),
        (10, "no pixels.tif", "EPSG:32617", None, timestamp_at(11)),
    ]


def make_pixels():
    rng = random.Random(6)
    # (red, NIR) pairs whose NDVI falls exactly on the legend's class boundaries.
    boundary_pairs = [
        (0, 0),
        (9, 9),
        (80, 120),
        (70, 130),
        (50, 150),
        (30, 170),
        (0, 65535),
        (65535, 0),
    ]
    rows = []
    for scene_id, size in [
        (1, 33),
        *((scene_id, 14) for scene_id in (*range(2, 10), 77)),
    ]:
        for y in range(size):
            for x in range(size):
                random_pair = (rng.randrange(20000), rng.randrange(50000))
                red, nir = _maybe_edge_case(rng, random_pair, boundary_pairs, 0.15)
                bands = [red, rng.randrange(65536), 1234, nir, rng.randrange(65536)]
                bands.append(
                    0 if scene_id == 9 else _maybe_edge_case(rng, 255, [0, 1], 0.25)
                )
                bands = [_maybe_edge_case(rng, band, [None], 0.02) for band in bands]
                if scene_id == 8:
                    bands[3] = None
                if rng.random() < 0.97:
                    rows.append((scene_id, y, x, *bands))
    rows += [
        (78, 0, 0, 1, 2, 3, 4, 5, 255),
        (79, 2_000_000_000, 512, 1, 2, 3, 9, 5, 255),
    ]
    rng.shuffle(rows)
    return rows


def make_uploads():
    """Build ``orthophoto_files`` rows, each with its samples appended (None if unreadable)."""
    six_band, three_band, eight_band = (
        random_samples(bands, 9, 7, bands) for bands in (6, 3, 8)
    )
    blank = 0 * six_band
    deflated = geotiff(six_band, deflate=True)
    uploads = [
        ("a.tif", 0, geotiff(six_band), six_band),
        (
            "a.tif",
            0,
            geotiff(eight_band, ">", deflate=True, rows_per_strip=1),
            eight_band,
        ),
        ("a.tif", 9, deflated[:-3], None),
        ("A.tif", 5, geotiff(three_band, ">", rows_per_strip=64), three_band),
        ("A.tif", 1, deflated, six_band),
        ("año <1> & 2.tif", 2, geotiff(blank, georeferenced=False), blank),
        ("bad.tif", 3, None, None),
        ("bad.tif", 4, b"", None),
        ("bad.tif", 5, b"upload failed", None),
        ("last strip.tif", 6, deflated[:700] + bytes(20) + deflated[720:], None),
    ]
    return [
        (n, path, timestamp_at(seconds), *content)
        for n, (path, seconds, *content) in enumerate(uploads)
    ]
