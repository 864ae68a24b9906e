"""Compare each job with a row-by-row Python reference implementation on the edge-case tables."""

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations, pairwise, product

import pytest

from panelmend.schema import (
    CELL_KEYS,
    CLOSING_MONTH,
    ESTIMATES,
    FACILITIES,
    MEASURES,
    ROW_KEYS,
    SERIES_KEYS,
    TARGETS,
    TEST,
    TIERS,
    TRAIN,
)
from tests import row_by_row as plain
from tests.made_up import make_edge_case_tables
from tests.row_by_row import (
    Row,
    first,
    group_rows,
    mean,
    drop_nulls,
    ratio,
    scores,
    multiply,
    total,
)
from tests.support import assert_same_rows, make_table_like, month

TABLES = make_edge_case_tables()
PANEL = plain.build_panel(TABLES["panel_train"], TABLES["panel_test"])
LABELLED = [row for row in PANEL if row.split == TRAIN]
UNLABELLED = [row for row in PANEL if row.split == TEST]
TRAIN_ONLY_PANEL = plain.build_panel(TABLES["panel_train"])

UPDATES = list({row["update_id"]: row for row in TABLES["panel_updates"]}.values())
SORTED_UPDATES = sorted(UPDATES, key=lambda row: (row["reported_at"], row["update_id"]))
UPSERTED_ROWS = {
    row["row_id"]: row for row in TABLES["panel_train"] + SORTED_UPDATES
}.values()

CELL_COLUMNS = ("period", *SERIES_KEYS)
SIBLING_COLUMNS = ("sib_cases", "sib_unit_cost")
WIDE_COLUMNS = ("members", "cases_30", "cases_40", "unit_cost_30", "unit_cost_40")
SHIFTS = list(product(("cases", "members"), (Row.lag, Row.lead), (1, 2, 3, 6)))

REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[], Iterable[tuple]]] = {}


def defines_job(function: Callable[[], Iterable[tuple]]):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def get_submitted_estimates(row_id: int, table_name: str = "estimates_final") -> tuple:
    submitted = [row for row in TABLES[table_name] if row["row_id"] == row_id]
    return tuple(
        mean(plain.finite_or_none(row[col]) for row in submitted) for col in ESTIMATES
    )


def get_completed_targets(row: Row) -> tuple:
    return (
        row.values(*TARGETS)
        if row.split == TRAIN
        else get_submitted_estimates(row.row_id)
    )


def split_sizes(rows: list[Row]) -> tuple[int, int]:
    return sum(row.split == TRAIN for row in rows), sum(
        row.split == TEST for row in rows
    )


def build_wide_rows() -> list[Row]:
    rows = []
    groups = group_rows(
        (row for row in LABELLED if row.tier in TIERS), "region_id", "period"
    )
    for (region_id, period), filings in sorted(groups.items()):
        latest = {row.tier: row for row in filings}
        values = {
            f"{col}_{tier}": latest[tier][col] if tier in latest else None
            for col, tier in product(("row_id", *MEASURES), TIERS)
        }
        members = first([values["members_30"], values["members_40"]])
        rows.append(Row(region_id=region_id, period=period, members=members, **values))
    return plain.link_series_rows(rows, "region_id")


def get_outlier_flags(row: Row, col: str) -> tuple:
    return plain.sigma_flags(row[col], (other[col] for other in row.series))


def check_outlier_against_history(row: Row | dict, value) -> Iterable[tuple]:
    history = [
        r.cases for r in LABELLED if all(r[key] == row[key] for key in SERIES_KEYS)
    ]
    is_low, is_high = plain.sigma_flags(value, history)
    if (is_low or is_high) and len(set(drop_nulls(history))) > 1:
        yield value, *plain.mean_and_stddev(history), "lower" if is_low else "upper"


@defines_job
def load_panel():
    for row_number, row in enumerate(PANEL, start=1):
        yield row.split, row.row_id, row_number, *labels(row), *row.values(*MEASURES)


@defines_job
def impute_unit_cost():
    return ((row.row_id, row.neighbor_mean("unit_cost")) for row in UNLABELLED)


@defines_job
def stream_cost_imputation():
    for r in UNLABELLED:
        yield r.row_id, r.prev("unit_cost"), r.next("unit_cost"), r.neighbor_mean(
            "unit_cost"
        )


@defines_job
def adjacent_mean_submission():
    return ((row.row_id, *map(row.adjacent_mean, TARGETS)) for row in UNLABELLED)


@defines_job
def naive_predictions():
    return (
        (r.split, r.row_id, *r.naive("cases"), *r.naive("unit_cost")) for r in PANEL
    )


@defines_job
def predict_neighbor_mean():
    return ((row.split, row.row_id, *map(row.neighbor_mean, TARGETS)) for row in PANEL)


@defines_job
def predict_lead_carried():
    return ((row.split, row.row_id, *map(row.carried_lead, TARGETS)) for row in PANEL)


@defines_job
def predict_region_median():
    for rows in group_rows(PANEL, "region_id").values():
        medians = [plain.median(row[col] for row in rows) for col in TARGETS]
        yield from ((row.split, row.row_id, row.region_id, *medians) for row in rows)


@defines_job
def fill_gaps():
    for r in PANEL:
        filled = (
            first([r[col], lookup(col)])
            for col in TARGETS
            for lookup in (r.prev, r.next)
        )
        yield r.split, r.row_id, *filled


def compute_ages(row: Row, col: str) -> list:
    prev_period = row.prev(col, "period")
    next_period = row.next(col, "period")
    latest = prev_period if row[col] is None else row.period
    return [
        plain.month_diff(row.period, period)
        for period in (latest, prev_period, next_period)
    ]


@defines_job
def observation_ages():
    return (
        (
            row.split,
            row.row_id,
            *compute_ages(row, "cases"),
            *compute_ages(row, "unit_cost"),
        )
        for row in PANEL
    )


@defines_job
def shift_features():
    for r in PANEL:
        yield r.split, r.row_id, r.cases, r.members, *(
            shift(r, c, n) for c, shift, n in SHIFTS
        )


@defines_job
def feature_completeness():
    for ((split,), rows), (col, shift, n) in product(
        group_rows(PANEL, "split").items(), SHIFTS
    ):
        count = len(drop_nulls(shift(row, col, n) for row in rows))
        yield split, f"{col}_{shift.__name__}{n}", count, count / len(rows)


def build_rows_with_siblings() -> list[Row]:
    latest = {
        r.values(*CELL_KEYS): r.values(*TARGETS) for r in LABELLED if r.tier in TIERS
    }
    rows = plain.build_panel(TABLES["panel_train"], TABLES["panel_test"])
    for row in rows:
        sibling_key = row.region_id, sum(TIERS) - row.tier, row.period
        row.sib_cases, row.sib_unit_cost = latest.get(sibling_key, (None, None))
    return rows


@defines_job
def sibling_metrics():
    return (
        row.values(*ROW_KEYS, *CELL_COLUMNS, *SIBLING_COLUMNS)
        for row in build_rows_with_siblings()
    )


def labels(row: Row) -> tuple:
    return (
        *row.values(*CELL_COLUMNS),
        f"{row.region_id}-{row.tier}",
        row.period.month,
        row.period.year,
    )


def features(row: Row) -> dict:
    result = with_shifts(row, ["members"], ["members"], Row.lag, Row.lead)
    result |= {col: first([row[col], row.prev(col)]) for col in SIBLING_COLUMNS}
    for col, lookup in product((*TARGETS, *SIBLING_COLUMNS), (row.prev, row.next)):
        result[f"{col}_{lookup.__name__}"] = lookup(col)
    (_, *own_ages), (sibling_age, *sibling_ages) = compute_ages(
        row, "cases"
    ), compute_ages(row, "sib_cases")
    return result | dict(enumerate([sibling_age, *own_ages, *sibling_ages]))


@defines_job
def build_features():
    for row in build_rows_with_siblings():
        yield row.split, row.row_id, *labels(row), *features(row).values(), *row.values(
            *TARGETS
        )


@defines_job
def model_matrix():
    for row in build_rows_with_siblings():
        edge_fills = {f"{col}_prev": row.filled_prev(col) for col in TARGETS}
        edge_fills["cases_next"] = first([row.next("cases"), 1])
        filled = (first([value, -1]) for value in (features(row) | edge_fills).values())
        facilities = sum(first([count, -1]) for count in row.values(*FACILITIES))
        yield row.split, row.row_id, *labels(row), *filled, facilities, *row.values(
            *TARGETS
        )


@defines_job
def encode_categoricals():
    for idx, feature in enumerate(
        ("region_id", "tier", "series_id", "month", "year"), start=1
    ):
        vocab = sorted({labels(row)[idx] for row in LABELLED})
        for value in {labels(row)[idx] for row in PANEL}:
            sizes = split_sizes([row for row in PANEL if labels(row)[idx] == value])
            yield feature, str(value), (
                vocab.index(value) if value in vocab else None
            ), *sizes


@defines_job
def stream_csv_intake():
    """Yield counts based on how the test files are generated. Non-finite costs are quarantined."""
    costs = (row.get("unit_cost") for row in TABLES["panel_train"][:30])
    n_non_finite = sum(plain.finite_or_none(cost) is None for cost in drop_nulls(costs))
    yield "train_1.csv", TRAIN, 43, 3, 32 - n_non_finite, 8 + n_non_finite
    yield "test_1.csv", TEST, 17, 1, 15, 1
    yield "Train_2.csv", TEST, 3, 1, 1, 1
    yield "train_3.csv", TRAIN, 1, 1, 0, 0


@defines_job
def pivot_tiers():
    pivot_cols = [f"{col}_{tier}" for col in MEASURES for tier in TIERS]
    return (
        row.values("region_id", "period", *pivot_cols, "members")
        for row in build_wide_rows()
    )


@defines_job
def wide_shift_features():
    for row in build_wide_rows():
        shifts = product((row.lag, row.lead), (1, 2, 3), WIDE_COLUMNS)
        yield *row.values("region_id", "period", *WIDE_COLUMNS), *(
            f(c, n) for f, n, c in shifts
        )


@defines_job
def tier_conflicts():
    rows = (
        row.values("region_id", "period", "members_30", "members_40")
        for row in build_wide_rows()
    )
    return (row for row in rows if plain.distance(*row[2:]))


@defines_job
def stream_tier_pairs():
    for row in build_wide_rows():
        ids = row.values("row_id_30", "row_id_40")
        members_diff = plain.distance(row.members_30, row.members_40)
        if None not in ids:
            has_conflict = None if members_diff is None else members_diff > 0
            yield row.region_id, row.period, *ids, *row.values(
                *WIDE_COLUMNS[1:]
            ), has_conflict


@defines_job
def unpivot_measures():
    return (
        (r.split, r.row_id, col, *r.values(*CELL_COLUMNS), r[col])
        for r in PANEL
        for col in MEASURES
    )


@defines_job
def facility_profile():
    for r in PANEL:
        yield r.split, r.row_id, r.signature, total(
            r.values(*FACILITIES)
        ) or 0, r.fac_total


@defines_job
def naive_baseline_scores():
    for col in TARGETS:
        for idx, name in enumerate(("previous", "next", "blend")):
            yield name, col, *scores(
                (row[col], row.naive(col)[idx]) for row in LABELLED
            )
        override_month = CLOSING_MONTH if col == "cases" else None
        pairs = (
            (r[col], 1 if r.period == override_month else r.filled_prev(col))
            for r in LABELLED
        )
        yield "previous_override", col, *scores(pairs)


@defines_job
def report_baseline_scores():
    def region_median(row: Row, col: str):
        return plain.median(
            other[col] for other in LABELLED if other.region_id == row.region_id
        )

    for name, rows, predict in [
        ("region_median", LABELLED, region_median),
        ("adjacent_panel", LABELLED, Row.adjacent_mean),
        ("adjacent_train", TRAIN_ONLY_PANEL, Row.adjacent_mean),
        ("lead_carried", LABELLED, Row.carried_lead),
    ]:
        covered = [
            row for row in rows if all(predict(row, col) is not None for col in TARGETS)
        ]
        yield from (
            (name, c, *scores((r[c], predict(r, c)) for r in covered)) for c in TARGETS
        )


@defines_job
def edge_leakage_audit():
    for col in TARGETS:
        rows = [
            (r[col], r.neighbor_mean(col), mean([r.prev(col), r.next(col)]))
            for r in LABELLED
        ]
        for idx, name in enumerate(("shipped", "leak_free"), start=1):
            yield name, col, *scores(
                (row[0], row[idx]) for row in rows if None not in row
            )


def gap_months(row: Row, col: str) -> int | None:
    return plain.month_diff(row.next(col, "period"), row.prev(col, "period"))


@defines_job
def error_by_gap():
    for col in TARGETS:
        scorable = (row for row in TRAIN_ONLY_PANEL if row[col])
        rows = [
            (gap_months(row, col), row[col], row.neighbor_mean(col)) for row in scorable
        ]
        for gap in set(drop_nulls(row[0] for row in rows)):
            yield col, gap, *scores(row[1:] for row in rows if row[0] == gap)


@defines_job
def expected_submission_error():
    for col in TARGETS:
        gap_metrics = [row for row in error_by_gap() if row[0] == col]
        gaps = drop_nulls(gap_months(row, col) for row in UNLABELLED)
        nearest = [
            min((abs(m[1] - gap), -m[1], *m[3:]) for m in gap_metrics) for gap in gaps
        ]
        offsets, _, mapes, maes = zip(*nearest, strict=True)
        neighbor_counts = Counter(
            len(drop_nulls([row.prev(col), row.next(col)])) for row in UNLABELLED
        )
        yield col, neighbor_counts[2], neighbor_counts[1], neighbor_counts[
            0
        ], offsets.count(0), mean(mapes), mean(maes)


@defines_job
def gap_profile():
    def classify_gap(row: Row) -> tuple:
        start = row.prev("cases", "period")
        end = row.next("cases", "period")
        names = ("after_last", "between") if start else ("no_values", "before_first")
        position = names[end is not None]
        span = (
            plain.month_diff(end or row.period, start or row.period)
            if start or end
            else None
        )
        return row.tier, position, span

    tier_counts = Counter(row.tier for row in UNLABELLED)
    return (
        (*key, n, n / tier_counts[key[0]])
        for key, n in Counter(map(classify_gap, UNLABELLED)).items()
    )


@defines_job
def compare_predictions():
    for row in LABELLED:
        preds = row.carried_lead("cases"), row.adjacent_mean("cases")
        errors = (
            f(row.cases, p)
            for f in (plain.distance, plain.relative_error)
            for p in preds
        )
        if preds[0] is not None:
            yield row.row_id, row.cases, *preds, *errors


@defines_job
def worst_errors():
    rows = [
        row
        for row in LABELLED
        if row.cases and None not in map(row.carried_lead, TARGETS)
    ]
    errors = [
        (-plain.relative_error(r.cases, r.carried_lead("cases")), r.row_id, r)
        for r in rows
    ]
    for rank, (error, row_id, row) in enumerate(sorted(errors)[:100], start=1):
        yield row_id, rank, *row.values(*CELL_COLUMNS, "cases"), row.carried_lead(
            "cases"
        ), -error


@defines_job
def outlier_error_impact():
    def get_error(row: Row):
        return plain.relative_error(row.cases, row.filled_prev("cases"))

    scored = [row for row in LABELLED if get_error(row) is not None]
    groups = group_rows(
        scored,
        lambda r: any(get_outlier_flags(r, "cases")),
        lambda r: r.period == CLOSING_MONTH,
    )
    for key, rows in groups.items():
        errors = list(map(get_error, rows))
        yield *key, len(rows), 100 * mean(errors), sum(errors) / sum(
            map(get_error, scored)
        )


@defines_job
def validate_submission():
    expected_ids = {r.row_id for r in UNLABELLED}
    submitted = group_rows(TABLES["estimates_final"], "row_id")
    for row_id in expected_ids | {row_id for (row_id,) in submitted}:
        values = [
            [plain.finite_or_none(row[col]) for col in ESTIMATES]
            for row in submitted[row_id,]
        ]
        checks = {
            "missing": not values,
            "unknown": row_id not in expected_ids,
            "repeated": len(values) > 1,
            "not_finite": any(None in pair for pair in values),
            "below_floor": any(
                case < 1 for case in drop_nulls(pair[0] for pair in values)
            ),
        }
        yield from (
            (row_id, name, len(values)) for name, failed in checks.items() if failed
        )


@defines_job
def complete_panel():
    for row in PANEL:
        imputed = row.split == TEST and bool(drop_nulls(get_completed_targets(row)))
        yield *row.values(*ROW_KEYS, *CELL_COLUMNS, "members"), *get_completed_targets(
            row
        ), imputed


@defines_job
def completed_period_totals():
    def sum_cases_and_cost(pairs: list[tuple]) -> tuple:
        return (
            total(pair[0] for pair in pairs) or 0,
            total(multiply(*pair) for pair in pairs) or 0,
        )

    for key, rows in group_rows(PANEL, "period", "tier").items():
        observed, imputed = (
            [get_completed_targets(r) for r in rows if r.split == split]
            for split in (TRAIN, TEST)
        )
        share = ratio(
            sum_cases_and_cost(imputed)[1], sum_cases_and_cost(observed + imputed)[1]
        )
        yield *key, *sum_cases_and_cost(observed), *sum_cases_and_cost(imputed), sum(
            None in pair for pair in imputed
        ), share


@defines_job
def region_profile():
    for key, rows in group_rows(PANEL, "region_id", "period").items():
        members = mean(row.members for row in rows)
        yield *key, "members", None, None, members, members
        for r in (row for row in rows if row.tier in TIERS):
            yield *key, f"cases_{r.tier}", r.split, r.row_id, r.cases, get_completed_targets(
                r
            )[
                0
            ]


@defines_job
def closing_month_override():
    for row in UNLABELLED:
        (case, cost), is_closing = (
            get_submitted_estimates(row.row_id),
            row.period == CLOSING_MONTH,
        )
        yield row.row_id, row.period, case, 1 if is_closing else case, cost, is_closing


@defines_job
def publish_submission():
    for row_id in {
        row["row_id"] for row in TABLES["estimates_draft"] + TABLES["estimates_final"]
    }:
        yield row_id, get_submitted_estimates(row_id)[0], get_submitted_estimates(
            row_id, "estimates_draft"
        )[1], TEST


@defines_job
def submission_summary():
    for name, (idx, col) in product(("draft", "final"), enumerate(ESTIMATES)):
        values = drop_nulls(
            get_submitted_estimates(row.row_id, f"estimates_{name}")[idx]
            for row in UNLABELLED
        )
        stats = min(values), *plain.quartiles(values), max(values), mean(values)
        yield name, col, len(values), len(UNLABELLED) - len(values), *stats


@defines_job
def submission_drift():
    for key, rows in group_rows(UNLABELLED, "period", "tier").items():
        for idx, col in enumerate(ESTIMATES):
            drafts = (
                get_submitted_estimates(row.row_id, "estimates_draft")[idx]
                for row in rows
            )
            all_pairs = zip(
                drafts, (get_completed_targets(row)[idx] for row in rows), strict=True
            )
            if pairs := [pair for pair in all_pairs if None not in pair]:
                yield *key, col, len(pairs), mean(
                    new - old for old, new in pairs
                ), scores(pairs)[1]


@defines_job
def implausible_estimates():
    for row in UNLABELLED:
        for outlier in check_outlier_against_history(
            row, get_submitted_estimates(row.row_id)[0]
        ):
            yield *row.values("row_id", *CELL_KEYS), *outlier


@defines_job
def stream_outlier_alerts():
    for row in UPDATES:
        for outlier in check_outlier_against_history(row, row["cases"]):
            yield *(row[col] for col in ("update_id", "row_id", *CELL_KEYS)), *outlier


@defines_job
def stream_update_lateness():
    for (day, tier), rows in group_rows(
        UPDATES, lambda r: r["reported_at"].date(), "tier"
    ).items():
        lags = [(day - row["period"]).days for row in rows]
        yield day, tier, len(lags), mean(lags), max(lags)


@defines_job
def upsert_panel_updates():
    existing_ids = {row.row_id for row in LABELLED}
    for row in plain.build_panel(UPSERTED_ROWS):
        update_id = getattr(row, "update_id", None)
        change_type = "updated" if row.row_id in existing_ids else "inserted"
        outcome = "kept" if update_id is None else change_type
        yield *row.values("row_id", *CELL_COLUMNS, *MEASURES), outcome, update_id


@defines_job
def refresh_cost_estimates():
    old_costs = dict(impute_unit_cost())
    for row in plain.build_panel(UPSERTED_ROWS, TABLES["panel_test"]):
        if (
            row.split == TEST
            and row.neighbor_mean("unit_cost") != old_costs[row.row_id]
        ):
            yield *row.values("row_id", *CELL_KEYS), old_costs[
                row.row_id
            ], row.neighbor_mean("unit_cost")


def compute_totals(rows: list[Row]) -> tuple:
    cost = total(multiply(row.cases, row.unit_cost) for row in rows)
    return len({row.region_id for row in rows}), total(row.cases for row in rows), cost


@defines_job
def stream_upsert_totals():
    groups = group_rows(plain.build_panel(UPSERTED_ROWS), "period", "tier")
    return ((*key, len(rows), *compute_totals(rows)) for key, rows in groups.items())


@defines_job
def period_totals():
    for key, rows in group_rows(LABELLED, "period", "tier").items():
        n_regions, cases, cost = compute_totals(rows)
        avg_cost = ratio(
            cost, total(row.cases for row in rows if row.unit_cost is not None)
        )
        yield *key, cases, cost, avg_cost, n_regions, ratio(cases, n_regions), ratio(
            cost, n_regions
        )


@defines_job
def region_ratios():
    for key, rows in group_rows(
        LABELLED, "region_id", "period", "tier", "signature"
    ).items():
        members, cases, cost = (total(row[col] for row in rows) for col in MEASURES)
        yield *key, len(rows), members, cases, cost, ratio(cases, members), ratio(
            cost, cases
        )


@defines_job
def series_signature_counts():
    for key, rows in group_rows(LABELLED, *SERIES_KEYS).items():
        yield *key, len(group_rows(rows, "period", "signature")), len(
            group_rows(rows, "signature")
        )


@defines_job
def monthly_seasonality():
    eligible_rows = [
        row for row in LABELLED if (row.cases or 0) > 0 and row.period < CLOSING_MONTH
    ]
    series_years = group_rows(
        eligible_rows, *SERIES_KEYS, lambda row: row.period.year
    ).values()
    seasonal_index = {
        r.row_id: r.cases / mean(other.cases for other in group)
        for group in series_years
        for r in group
    }
    for key, rows in group_rows(
        eligible_rows, "tier", lambda row: row.period.month
    ).items():
        yield *key, len(rows), mean(seasonal_index[row.row_id] for row in rows)


@defines_job
def series_drilldown():
    rows = group_rows(PANEL, *SERIES_KEYS)[1, 30]
    return (
        row.values(*ROW_KEYS, *CELL_COLUMNS, *MEASURES)
        for row in rows
        if row.period < CLOSING_MONTH
    )


@defines_job
def period_stats():
    for key, rows in group_rows(LABELLED, "period").items():
        cases = drop_nulls(row.cases for row in rows)
        aggregates = plain.least, plain.greatest, plain.median, mean
        yield *key, len(cases), *(aggregate(cases) for aggregate in aggregates)


def described(name: str, values: list) -> tuple:
    non_null = drop_nulls(values)
    stats = (
        *plain.mean_and_stddev(non_null),
        min(non_null),
        *plain.quartiles(non_null),
        max(non_null),
    )
    return name, len(non_null), len(values) - len(non_null), *stats


@defines_job
def describe_columns():
    return (
        described(col, [row[col] for row in LABELLED])
        for col in (*MEASURES, *FACILITIES)
    )


@defines_job
def comparison_summary():
    names = map(
        "_".join, product(("predict", "abs_error", "rel_error"), ("lead", "adjacent"))
    )
    _, *columns = zip(*compare_predictions(), strict=True)
    return map(described, ("cases", *names), columns)


@defines_job
def sigma_outliers():
    for row, col in product(PANEL, ("cases", "members")):
        (is_low, is_high), stats = get_outlier_flags(row, col), plain.mean_and_stddev(
            other[col] for other in row.series
        )
        yield row.split, row.row_id, col, row[
            col
        ], *stats, is_low, is_high, is_low or is_high


@defines_job
def outlier_mix():
    names = {(1, 0): "lower", (0, 1): "upper", (1, 1): "both", (0, 0): "none"}
    for col, ((split,), rows) in product(
        ("cases", "members"), group_rows(PANEL, "split").items()
    ):
        counts = Counter(
            names.get(get_outlier_flags(row, col), "unknown") for row in rows
        )
        if col == "cases":
            del counts["unknown"]
        yield from (
            (col, split, flag, n, 100 * n / counts.total())
            for flag, n in counts.items()
        )


@defines_job
def outlier_rate():
    for key, rows in group_rows(LABELLED, "period").items():
        if flags := [
            any(get_outlier_flags(r, "cases"))
            for r in rows
            if None not in get_outlier_flags(r, "cases")
        ]:
            yield *key, sum(flags), flags.count(False), mean(flags)


def compute_correlations(rows: list[Row], cols: tuple[str, ...]):
    for x, y in product(cols, cols):
        r, n_pairs = plain.pearson(row.values(x, y) for row in rows)
        yield x, y, None if x == y else r, n_pairs


@defines_job
def corr_matrix():
    return compute_correlations(LABELLED, MEASURES)


@defines_job
def corr_across_tiers():
    complete_rows = [
        row for row in build_wide_rows() if None not in row.values(*WIDE_COLUMNS)
    ]
    return compute_correlations(complete_rows, WIDE_COLUMNS)


def with_shifts(
    row: Row, base_cols: Iterable[str], shift_cols: Iterable[str], *shifts
) -> dict:
    shifted = {
        f"{col}_{shift.__name__}1": shift(row, col)
        for col, shift in product(shift_cols, shifts)
    }
    return {col: row[col] for col in base_cols} | shifted


@defines_job
def corr_focus():
    shift_cols = (*FACILITIES, "fac_total", *TARGETS)
    base_cols = {"row_id", *SERIES_KEYS, "members", *shift_cols} - {"fac_ds"}
    rows = [
        with_shifts(row, base_cols, shift_cols, Row.lag, Row.lead) for row in LABELLED
    ]
    for name in rows[0].keys() - TARGETS:
        cases_corr, cost_corr = (
            plain.pearson((row[name], row[col]) for row in rows) for col in TARGETS
        )
        yield name, *cases_corr, *cost_corr


@defines_job
def corr_shifted_pairs():
    variants = {"lag": [Row.lag], "lead": [Row.lead], "both": [Row.lag, Row.lead]}
    for variant, shifts in variants.items():
        rows = [
            with_shifts(row, WIDE_COLUMNS, WIDE_COLUMNS, *shifts)
            for row in build_wide_rows()
        ]
        for x, y in combinations(sorted(rows[0]), 2):
            r, n_pairs = plain.pearson(
                (row[x], row[y]) for row in rows if None not in row.values()
            )
            if r is not None and (variant == "lag" or {x, y} & set(WIDE_COLUMNS[1:])):
                yield variant, x, y, r, n_pairs


@defines_job
def data_quality_summary():
    cells = {row.values(*CELL_KEYS) for row in PANEL}
    common_checks = {
        "repeated_cell": lambda r: (r.lead("split"), r.lead("period"))
        == (r.split, r.period),
        "odd_tier": lambda r: r.tier not in TIERS,
        "no_sibling": lambda r: (
            r.tier in TIERS
            and (r.region_id, sum(TIERS) - r.tier, r.period) not in cells
        ),
        "bad_members": lambda r: (r.members or 0) <= 0,
        "null_facility": lambda r: r.fac_total is None,
    }
    split_checks = {
        TRAIN: {
            "bad_cases": lambda r: (r.cases or 0) <= 0,
            "bad_cost": lambda r: (r.unit_cost or 0) <= 0,
            "cases_over_members": has_more_cases_than_members,
        },
        TEST: {"unseen_series": lambda r: split_sizes(r.series)[0] == 0},
    }
    for (split,), rows in group_rows(PANEL, "split").items():
        for name, fails_check in (common_checks | split_checks[split]).items():
            yield split, name, sum(map(fails_check, rows)), len(rows)


def has_more_cases_than_members(row: Row) -> bool:
    return None not in (row.cases, row.members) and row.cases > row.members


@defines_job
def exposure_anomalies():
    for row in filter(has_more_cases_than_members, LABELLED):
        yield *row.values("row_id", *CELL_KEYS, "members", "cases"), ratio(
            row.cases, row.members
        )


@defines_job
def panel_overview():
    for key, rows in group_rows(PANEL, "split").items():
        counts = (
            len(rows),
            len(group_rows(rows, "region_id")),
            len(group_rows(rows, *SERIES_KEYS)),
        )
        yield *key, *counts, min(row.period for row in rows), max(
            row.period for row in rows
        )


@defines_job
def group_counts():
    grains = {
        "region": {"region_id"},
        "period": {"period"},
        "period_tier": {"period", "tier"},
    }
    for grain, group_cols in (grains | {"all": set()}).items():
        output_cols = [
            col if col in group_cols else None
            for col in ("region_id", "period", "tier")
        ]
        counts = Counter(
            (row.split, *(col and row[col] for col in output_cols)) for row in PANEL
        )
        yield from ((grain, *key, n_rows) for key, n_rows in counts.items())


@defines_job
def split_ratio():
    for key, rows in group_rows(PANEL, "period").items():
        n_train, n_test = (size or None for size in split_sizes(rows))
        yield *key, n_train, n_test, n_train and ratio(n_test, len(rows)), ratio(
            n_test, len(rows)
        )


@defines_job
def split_grid():
    for key, rows in group_rows(
        (r for r in PANEL if r.tier == 30), "region_id", "period"
    ).items():
        yield *key, *split_sizes(rows), (
            "Both" if all(split_sizes(rows)) else rows[0].split
        )


@defines_job
def train_only_series():
    series = group_rows(PANEL, *SERIES_KEYS)
    return (
        (*key, len(rows)) for key, rows in series.items() if split_sizes(rows)[1] == 0
    )


@defines_job
def series_test_share():
    for key, rows in group_rows(PANEL, *SERIES_KEYS).items():
        if all(sizes := split_sizes(rows)):
            yield *key, *sizes, sizes[1] / len(rows)


@defines_job
def missing_months():
    for key, rows in group_rows(PANEL, *SERIES_KEYS).items():
        for before, after in pairwise(plain.month_number(row.period) for row in rows):
            if after > before + 1:
                yield *key, month(before + 1, 0), month(
                    after - 1, 0
                ), after - before - 1


@defines_job
def unpaired_periods():
    groups = group_rows(PANEL, "region_id", "period", "members")
    return ((*key, len(rows)) for key, rows in groups.items() if len(rows) != 2)


@defines_job
def floor_counts():
    return Counter(row.period for row in LABELLED if row.cases == 1).items()


@defines_job
def floor_rows_in_span():
    for row in (row for row in TRAIN_ONLY_PANEL if row.cases == 1):
        start = row.series[0].period
        end = row.series[-1].period
        yield *row.values("row_id", *CELL_KEYS), start, end, row.period == end


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(result_of, odd_dir, name):
    result = result_of(name, odd_dir)
    assert_same_rows(result, make_table_like(result, REFERENCE_IMPLEMENTATIONS[name]()))
