"""Small input tables that cover edge cases. All IDs, loads and malformed text are synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from loadweave.operators.staging import to_arrow_table
from loadweave.sources.tables import SCHEMAS

# Nine days that span the start of European daylight saving time.
START = datetime(2023, 3, 19)
N_HOURS = 9 * 24

# IDs that differ only in case or whitespace, contain CSV special characters, or sort differently in UTF-8 and UTF-16.
VARYING_METERS = [
    "MT_A",
    "MT_A ",
    "mt_a",
    'MT_"B",x',
    "MT_C",
    "MT_D",
    "MT_E",
    "\N{FULLWIDTH TILDE}",
    "\U0001f50c",
]

FEATURE_SCHEMA = (
    "mt_01 double, mt_02 double, mt_03 double, mt_tariff string, mt_serviced string"
)
TABULAR_SCHEMA = f"{SCHEMAS['tabular_rows']}, {FEATURE_SCHEMA}"


def write_table(
    data_dir: Path, name: str, rows: list[tuple], schema: str | None = None
) -> str:
    """Write rows as the input table ``name`` and return the data folder."""
    schema = schema or (TABULAR_SCHEMA if name == "tabular_rows" else SCHEMAS[name])
    column_names = StructType.fromDDL(schema).names
    pq.write_table(
        to_arrow_table([dict(zip(column_names, row)) for row in rows], schema),
        data_dir / f"{name}.parquet",
    )
    return str(data_dir)


def reading(
    meter_id: str | None, hours: float | None, kw: float | None, delay: float = 0.5
) -> tuple:
    """Build a ``meter_readings`` row timestamped ``hours`` after ``START`` and received ``delay`` hours later."""
    ts = None if hours is None else START + timedelta(hours=hours)
    return meter_id, ts, kw, START + timedelta(hours=(hours or 0) + delay)


def _make_readings(rng: Random) -> list[tuple]:
    rows = []
    for hour in set(range(N_HOURS)) - {50}:
        evening_peak = math.exp(-((hour % 24 - 18) ** 2) / 8) * (1 + hour / 1000)
        for meter_index, meter_id in enumerate(VARYING_METERS):
            mean_kw = 10 + (-20 if meter_id == "MT_E" else 40) * evening_peak
            for offset in (0, 0.25, 0.999):
                kw = round((mean_kw + rng.gauss(0, 1 + 2 * meter_index)) * 8) / 8
                rows.append(
                    reading(
                        meter_id,
                        hour + offset,
                        kw,
                        rng.choice([0.5] * 20 + [24, 24.01, 70, -3]),
                    )
                )
        rows.append(reading("MT_IDLE", hour, rng.choice([0.0, None, math.nan])))
    rows += [
        reading("MT_STUCK", hour + n / 4, 0.1)
        for hour in range(N_HOURS)
        for n in range(3 + hour % 2)
    ]
    rows += [reading("MT_JOINS", hour, -2.5) for hour in range(180, 200, 2)]
    rows += [
        reading("MT_C", 7, kw) for kw in (None, math.nan, math.inf, -math.inf, 3.0, 4.0)
    ]
    rows += [
        reading(None, -500, 1.0),
        reading("MT_C", None, 1.0),
        reading("MT_TIMELESS", None, 1.0),
    ]
    rows += rows[:40]
    rng.shuffle(rows)
    return rows


def _make_export_lines(rng: Random) -> list[tuple]:
    def make_line(hour: int) -> str:
        evening_peak = math.exp(-((hour % 24 - 18) ** 2) / 8)
        cells = (
            f"{round((10 + 40 * evening_peak + rng.gauss(0, 2)) * 8) / 8}".replace(
                ".", ","
            )
            for _ in range(3)
        )
        return ";".join([f'"{START + timedelta(hours=hour)}"', *cells])

    ts = '"2023-03-26 01:15:00"'
    files = {
        1: ['"";"X1";"X2";"X3"', *map(make_line, range(N_HOURS))],
        2: [
            '\N{ZERO WIDTH NO-BREAK SPACE}""; "X3" ;;x3;"";"X3";"\r',
            *[f'{ts}; 1,5 ;7;"-2";8;" 3";4\r'] * 2,
            f"{ts};1.5;;1,2,3;;+4;\N{ARABIC-INDIC DIGIT THREE}",
            f"{ts};1,;;,5",
            ts,
            f"{ts};1;2;3;4;5;6;7",
            *(
                f"{invalid_ts};1"
                for invalid_ts in (
                    "2023-02-30 00:00:00",
                    "2023-03-26 24:00:00",
                    "2023-3-26 01:00:00",
                    "2023-03-26",
                )
            ),
            " \t\r",
            None,
        ],
        3: [None, f"{ts};1"],
        4: ['"only a time column"', ts],
    }
    numbered_lines = [
        (file_id, *entry)
        for file_id, lines in files.items()
        for entry in enumerate(lines)
    ]
    return [*numbered_lines, (-5, 4, f"{ts};1")]


def _make_links() -> list[tuple]:
    ids = [f"N{number:03d}" for number in Random(1).sample(range(200), 60)]
    chain_links = list(zip(ids[:30], ids[1:30]))
    star_links = [(ids[30], leaf) for leaf in ids[31:]]
    metered_links = [
        ("MT_A", "MT_C"),
        ("MT_C", "MT_A"),
        ("MT_A", "MT_C"),
        ("MT_C", "MT_D"),
        ("MT_E", "MT_C"),
    ]
    edge_cases = [
        ("MT_A ", "MT_D"),
        ("MT_STUCK", "MT_D"),
        ("MT_D", "MT_D"),
        ("LOOP", "LOOP"),
        ("ALONE", None),
        (None, None),
    ]
    return chain_links + star_links + metered_links + edge_cases


def _make_matrix_lines() -> list[tuple]:
    matrices = [
        ["0,1,2", " 1 ,0,00\r", "0,010,1"],
        ["0,0", "0,0"],
        ["0,1", "1"],
        ["0,1", "x,0"],
        ["0,1", None],
        ["0,1,", "1,0,", "1,1,1"],
        ["1" * 30],
    ]
    lines = [
        (matrix_id, *entry)
        for matrix_id, rows in enumerate(matrices)
        for entry in enumerate(rows)
    ]
    return [*lines, (20, 0, "0,1"), (20, 2, "1,0")]


def _make_extracts(rng: Random) -> tuple[list[tuple], list[tuple]]:
    tabular_rows, label_rows = [], [(9, 0, 1)]
    tariffs = ["flat"] * 6 + ["Flat", "flat ", "", None, "2023-01-01 00:00:00"]
    for i in range(400):
        file_id, row_no = divmod(i, 100)
        load = rng.random()
        label = int(load > 0.8)
        inline_label = rng.choice([label] * 12 + [None, 2]) if file_id != 1 else None
        split = ("train", "train", "val", "test")[file_id] if i % 97 else "Train"
        noise = rng.choice([rng.random()] * 9 + [None, math.nan, math.inf])
        serviced_at = rng.choice(["2023-03-26 01:30:00", "1969-12-31 23:59:59", None])
        tabular_rows.append(
            (
                3 * i,
                file_id,
                row_no,
                split,
                inline_label,
                load,
                noise,
                0.0,
                rng.choice(tariffs),
                serviced_at,
            )
        )
        if file_id < 3 and row_no < 90 + 10 * file_id:
            label_rows.append((file_id, row_no, rng.choice([label] * 20 + [None, -1])))
    tabular_rows += [
        (2000 + n, 5 + n // 3, n % 3, "test", int(n == 4), 0.5, 0.5, 0.0, "flat", None)
        for n in range(6)
    ]
    return tabular_rows, label_rows


def _make_predictions(rng: Random) -> tuple[list[tuple], list[tuple]]:
    tree_rows, logit_rows = [], []
    for run_id, n_samples in ((1, 150), (2, 40), (3, 3)):
        for split in ("train", "test", "Test"):
            for index in rng.sample(range(1000), n_samples):
                y_true = int(rng.random() < 0.3 and run_id != 3)
                proba = round(min(max(rng.gauss(0.3 + 0.4 * y_true, 0.3), 0), 1), 2)
                tree_rows.append(
                    (run_id, split, index, y_true, int(proba > 0.5), proba)
                )
                if index % 10:
                    logit_rows.append(
                        (
                            run_id,
                            split,
                            index,
                            y_true ^ (index % 17 == 0),
                            0.5,
                            round(rng.gauss(y_true), 1),
                        )
                    )
    for rows in (tree_rows, logit_rows):
        rows += [
            (run_id, "val", *rest) for run_id, split, *rest in rows if split == "train"
        ]
    tree_edge_cases = [
        (None, 1, 0.5),
        (2, 0, 0.5),
        (1, None, 0.5),
        (1, 1, math.nan),
        (0, 0, None),
        (0, 1, 1.5),
        (1, 0, -0.0),
    ]
    logit_edge_cases = [
        (1, 900.0, -900.0),
        (0, 2.0, 2.0),
        (None, 0.0, 1.0),
        (1, math.inf, 0.0),
        (0, math.nan, 0.0),
    ]
    tree_rows += [
        (1, "test", 2000 + n, *row) for n, row in enumerate(tree_edge_cases)
    ] + [(4, "val", 0, None, None, None)]
    tree_rows += [(5, "test", n, 1, 1, 0.9 - n / 10) for n in range(4)]
    logit_rows += [
        (1, "test", 2000 + n, *row) for n, row in enumerate(logit_edge_cases)
    ] + [(6, "test", 0, 1, 0.0, 1.0)]
    return tree_rows + tree_rows[::7], logit_rows + logit_rows[::5]


def _make_logs() -> tuple[list[tuple], list[tuple]]:
    def make_epoch(train_loss: float, val_loss: float, val_f1: float) -> dict:
        return {
            "epoch": 99,
            "train": {"loss": train_loss, "f1": 0.5},
            "val": {"loss": val_loss, "f1": val_f1},
        }

    overfit_history = {
        "config": {"hidden_channels": 64.0, "num_gcn_layers": 3, "dropout": 0.3},
        "epochs": [
            make_epoch(0.9, 0.5, 0.2),
            make_epoch(0.5, 0.5, 0.6),
            make_epoch(0.4, math.nan, math.nan),
            make_epoch(0.2, 0.8, 0.6),
        ],
        "test": {"f1": 0.7, "recall": 1},
    }
    mistyped_history = {
        "epochs": [
            7,
            None,
            {"train": 5, "val": {"loss": "0.5", "F1": 1, "f1": 0}},
            {"Train": {"loss": 1}},
        ]
    }
    valid_json = json.dumps(overfit_history, indent=2)
    malformed = [
        None,
        "",
        valid_json[:-1],
        valid_json[:90],
        valid_json + "}",
        valid_json + " x",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    parseable = [
        valid_json,
        valid_json,
        json.dumps(mistyped_history),
        '{"epochs": [], "test": {"loss": Infinity, "f1": 0.1}}',
        "{}",
    ]
    trials = [
        {"trial": 0, "score": math.nan},
        {
            "trial": 1,
            "score": 0.8,
            "cv_f1": 0.9,
            "params": {"max_depth": 4, "gamma": 0},
        },
        {"trial": 2, "score": 0.8, "params": {"max_depth": 9}},
        None,
    ]
    reports = [
        '{"optimization_log": [{"trial": 0}]}',
        json.dumps(
            {
                "test_metrics": {"f1": 0.25, "recall": math.nan},
                "optimization_log": trials,
            }
        ),
        '{"test_metrics": {}}',
        '{"test_metrics": {"other": [1]}}',
        None,
        '{"test_metrics": {"f1": 1}',
    ]
    return list(enumerate(malformed + parseable)), list(enumerate(reports))


def checkpoint(
    checkpoint_id: int,
    val_f1: float,
    hidden_channels: int,
    n_layers: int,
    has_config: bool = True,
) -> tuple:
    """Build a ``gcn_checkpoints`` row with random weights."""
    rng = np.random.default_rng(checkpoint_id)
    widths = [24, *[hidden_channels] * (n_layers + 1), 2]
    layers = [
        dict(
            weight=rng.normal(0.1, n_in**-0.5, (n_out, n_in)).tolist(),
            bias=rng.normal(0, 0.1, n_out).tolist(),
        )
        for n_in, n_out in zip(widths, widths[1:])
    ]
    config = dict(
        in_channels=24,
        hidden_channels=hidden_channels,
        num_gcn_layers=n_layers,
        dropout=0.3,
        num_classes=2,
    )
    return checkpoint_id, 1, val_f1, config if has_config else None, layers


def write_all_tables(data_dir: Path) -> str:
    """Write every input table and return the data folder."""
    rng = Random(0)
    node_list = [
        " MT_C\r",
        "\N{NO-BREAK SPACE}MT_A\N{EM SPACE}",
        "",
        None,
        "MT_GONE",
        "MT_C",
        "MT_E",
        "MT_D",
        "mt_a",
    ]
    tables = {
        "meter_readings": _make_readings(rng),
        "load_export_lines": _make_export_lines(rng),
        "node_list_lines": [
            (5 + 2 * i, line)
            for i, line in enumerate([*node_list, "MT_STUCK", "MT_JOINS"])
        ],
        "meter_links": _make_links(),
        "adjacency_lines": _make_matrix_lines(),
        "gcn_checkpoints": [
            checkpoint(1, 0.9, 3, 2, False),
            checkpoint(3, 0.7, 4, 3),
            checkpoint(2, 0.7, 3, 2),
        ],
    }
    tables["archive_readings"] = tables["meter_readings"]
    tables["tabular_rows"], tables["label_rows"] = _make_extracts(rng)
    tables["tree_predictions"], tables["gcn_logits"] = _make_predictions(rng)
    tables["gcn_histories"], tables["tree_reports"] = _make_logs()
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)
