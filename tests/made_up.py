"""Test table generators. All values, including the corrupted text, are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from panelmend.schema import (
    CLOSING_MONTH,
    FACILITIES,
    TARGETS,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
)
from tests.support import make_panel_row, month

NAN, INF = math.nan, math.inf


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small versions of all input tables with nulls, duplicates, edge cases and a hot key."""
    rng = random.Random(seed)
    train, test = _make_edge_case_panel(rng)
    return {
        "panel_train": train,
        "panel_test": test,
        "panel_updates": _make_edge_case_updates(rng, train),
        "estimates_draft": _make_edge_case_estimates(rng, test),
        "estimates_final": _make_edge_case_estimates(rng, test),
        "panel_csv_lines": _make_edge_case_panel_lines(train, test),
        "estimate_csv_lines": _make_edge_case_estimate_lines(),
    }


def make_seasonal_panel(
    n_regions: int = 30, seed: int = 3
) -> tuple[list[dict], list[dict]]:
    """Build train and test rows for seasonal series of varying scale, ending in a closing month.

    The test rows include their ground-truth targets, which are dropped when the table is written.
    """
    rng = random.Random(seed)
    train, test = [], []
    for region in range(1, n_regions + 1):
        scale = math.exp(rng.uniform(3, 10))
        for tier, share, cost in ((30, 1.0, 200.0), (40, 0.2, 4000.0)):
            for period in (month(month_num) for month_num in range(-29, 7)):
                level = (
                    scale
                    * share
                    * (1 + 0.2 * math.sin(period.month))
                    * rng.uniform(0.97, 1.03)
                )
                rows = test if rng.random() < 0.3 else train
                cases = 1 if period == CLOSING_MONTH else math.ceil(level)
                values = {
                    "cases": cases,
                    "unit_cost": cost * region * rng.uniform(0.98, 1.02),
                }
                values["members"] = int(scale * 40)
                rows.append(make_panel_row(len(rows), period, region, tier, **values))
    return train, test


def make_line_rows(file_name: str, lines: list[str]) -> list[dict]:
    """Build one row per raw line of a file, numbered from 1."""
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_train_line(**overrides: str) -> str:
    """Build a training CSV line from valid defaults and the given field overrides."""
    row = make_panel_row(1, month(1), cases=5, unit_cost=2.5) | overrides
    return ",".join(str(row[name]) for name in TRAIN_SCHEMA.names)


def _make_edge_case_values(rng: random.Random) -> dict:
    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    values = {
        "members": sample_value(100, None, 0, 3, 101, 5000),
        "cases": sample_value(rng.randint(20, 60), None, 0, -1, 1, 1, 900),
        "unit_cost": sample_value(
            round(rng.uniform(100, 200), 2), None, NAN, INF, -INF, 0.0, 1e7
        ),
        "fac_a": sample_value(1, None, 11, -1),
        "fac_b": sample_value(11, None, 1),
    }
    return values | (dict.fromkeys(FACILITIES) if rng.random() < 0.03 else {})


def _make_edge_case_panel(rng: random.Random) -> tuple[list[dict], list[dict]]:
    keys = [(1, 30, month(2))] * 110
    keys += [(1, rng.choice((30, 40)), month(rng.randint(-5, 6))) for _ in range(50)]
    keys += [
        (region, tier, month(month_num))
        for region in (2, 10, 2**40, -3)
        for tier in (30, 40)
        for month_num in range(-13, 7)
        if rng.random() < 0.85
    ]
    keys += [(2, 50, month(1)), (2, 30, date(2021, 3, 17)), (10, 40, month(-40))]
    row_specs = [(rng.random() < 0.7, key, _make_edge_case_values(rng)) for key in keys]

    # Short series with one letter per month: K = known targets, N = null targets, T = test row.
    patterns = ("K", "T", "KT", "TK", "TKT", "NKT", "TKN", "NT", "TT", "KKKT", "KTTK")
    for region, pattern in enumerate(patterns, start=20):
        for month_num, kind in enumerate(pattern, start=1):
            targets = dict(zip(TARGETS, (7, 0.1), strict=True)) if kind == "K" else {}
            row_specs.append((kind != "T", (region, 30, month(month_num)), targets))
    row_specs += [
        (False, (21, 30, month(9)), {}),
        (True, (2, 0, month(3)), _make_edge_case_values(rng)),
    ]

    rng.shuffle(row_specs)
    train, test = [], []
    for is_train, (region, tier, period), values in row_specs:
        rows = train if is_train else test
        rows.append(make_panel_row(3 * len(rows) - 20, period, region, tier, **values))
    return train, test


def _make_edge_case_updates(rng: random.Random, train: list[dict]) -> list[dict]:
    tier_zero_row = next(row for row in train if row["tier"] == 0)
    existing_rows = rng.sample([row for row in train if row is not tier_zero_row], 20)
    late_rows = [
        make_panel_row(5000 + n, month(n), rng.choice((2, 21, 77))) for n in range(6)
    ]
    versions = [
        rng.choice(existing_rows + late_rows)
        | _make_edge_case_values(rng)
        | ({"tier": 40} if n % 7 == 0 else {})
        for n in range(70)
    ]
    versions += [
        tier_zero_row | {"tier": 30},
        make_panel_row(6000, month(5), 2, cases=10**6),
    ]
    start = datetime(2021, 6, 10, tzinfo=UTC)
    updates = [
        row
        | {
            "update_id": n,
            "reported_at": start + timedelta(hours=rng.choice((0, 13, 23, 24))),
        }
        for n, row in enumerate(versions)
    ]
    return updates + updates[-1:] * 3 + rng.sample(updates, 10)


def _make_edge_case_estimates(rng: random.Random, test: list[dict]) -> list[dict]:
    ids = [row["row_id"] for row in test if rng.random() < 0.9] + [9001, 9002, 9002]
    ids += rng.sample(ids, 15)

    def sample_value():
        edge_cases = (None, NAN, INF, 0.5, -2.0, 7e3)
        return rng.choice(edge_cases) if rng.random() < 0.2 else rng.random() * 80

    return [
        {
            "row_id": n,
            "predict_case": sample_value(),
            "predict_unit_cost": sample_value(),
        }
        for n in ids
    ]


def _make_edge_case_panel_lines(train: list[dict], test: list[dict]) -> list[dict]:
    def to_csv_lines(rows: list[dict], cols: list[str], null_value: str) -> list[str]:
        fields = (
            [null_value if row.get(c) is None else str(row[c]) for c in cols]
            for row in rows
        )
        return [",".join(cols), *map(",".join, fields)]

    train_lines = to_csv_lines(train[:30], TRAIN_SCHEMA.names, "NA")
    train_lines += [
        "",
        " \r",
        '""',
        train_lines[0],
        train_lines[1],
        make_train_line() * 300,
        make_train_line()[:20],
    ]
    train_lines += [
        make_train_line(period="2021-02-30"),
        make_train_line(tier="", members="x"),
    ]
    train_lines += [
        make_train_line(cases=' "7" '),
        make_train_line(fac_a="1.0"),
        make_train_line(unit_cost="1e999"),
    ]
    test_lines = [
        line + "\r" for line in to_csv_lines(test[:15], TEST_SCHEMA.names, "")
    ]
    return [
        *make_line_rows("train_1.csv", train_lines),
        *make_line_rows("test_1.csv", [*test_lines, make_train_line()]),
        *make_line_rows("Train_2.csv", ["header", make_train_line(), test_lines[1]]),
        *make_line_rows("train_3.csv", [make_train_line()]),
    ]


def _make_edge_case_estimate_lines() -> list[dict]:
    header = "row_id,predict_case,predict_unit_cost"
    body = [
        "1,2.5,3",
        "1,2.5,3",
        "2,,NA",
        ' "3" ,1e2,-.5\r',
        "",
        "x,1,1",
        ",1,1",
        "4,Inf,1",
        "5,1",
    ]
    return [
        *make_line_rows("plain.csv", [header, *body, header]),
        *make_line_rows(
            "marked.csv", ['\ufeff"row_id", predict_case ,predict_unit_cost\r', *body]
        ),
        *make_line_rows(
            "swapped.csv", ["row_id,predict_unit_cost,predict_case", *body]
        ),
        *make_line_rows("wide.csv", [header + ",", *body]),
        *make_line_rows("headless.csv", body),
        *make_line_rows("cut.csv", [header, *body])[1:],
    ]
