"""Tests for jobs checked against bounds rather than exact results: sketches, models, sizes and processing times."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import fmean, median

import pytest

from millpond.datasets.carbon import KNOWN_FUELS
from millpond.functions.times import utc
from millpond.models.carbon import carbon_intensity_model
from millpond.models.faults import fault_duration_model
from millpond.plans.publishing import silver_summary, table_file_inventory
from millpond.reports.gas import gas_quantiles_approx
from millpond.reports.profiles import profile_distinct_approx, profile_frequent_values
from millpond.sources.feeds import GAS_FIELDS
from millpond.storage.lake import REPORTS
from tests.expected.datasets import extract_carbon_reading
from tests.support import plain
from tests.support.tables import assert_same_rows, get_column_types, rows_of


def value_counts(landing):
    return {
        name: Counter(
            row[name] for row in landing["gas_flows"] if row[name] is not None
        )
        for name in GAS_FIELDS
    }


def test_distinct_estimates_are_within_five_percent(spark, landing):
    counts = value_counts(landing)
    estimates = rows_of(profile_distinct_approx(spark, landing.path))
    assert [name for name, _, _ in estimates] == GAS_FIELDS
    for name, non_null_count, estimate in estimates:
        assert non_null_count == counts[name].total()
        assert estimate == pytest.approx(len(counts[name]), rel=0.05)


def test_frequent_values_are_complete_with_bounded_count_error(spark, landing):
    counts = value_counts(landing)
    row_count = len(landing["gas_flows"])
    estimates = {
        (name, value): count
        for name, value, count in rows_of(profile_frequent_values(spark, landing.path))
    }
    assert {
        (name, value)
        for name in counts
        for value, count in counts[name].items()
        if count >= 0.02 * row_count
    } <= set(estimates)
    for (name, value), count in estimates.items():
        assert (
            0.01 * row_count <= count <= counts[name][value] <= count + 0.01 * row_count
        )


def test_quantile_rank_error_is_within_one_percent(spark, landing):
    amounts_by_key = {}
    for row in landing["gas_flows"]:
        is_daily = (row["indicator_name"], row["period_type"], row["data_set"]) == (
            "Physical Flow",
            "day",
            "1",
        )
        key = (row["point_key"], row["direction_key"])
        amount = plain.whole((row["value_json"] or "").strip('"'))
        if (
            is_daily
            and plain.iso_time(row["period_from"])
            and None not in (*key, amount)
        ):
            amounts_by_key.setdefault(key, []).append(amount)

    estimates = rows_of(gas_quantiles_approx(spark, landing.path))
    assert sorted(row[:2] for row in estimates) == sorted(amounts_by_key)
    for point, direction, count, min_value, max_value, *quantiles in estimates:
        values = sorted(amounts_by_key[point, direction])
        assert (count, min_value, max_value, quantiles) == (
            len(values),
            values[0],
            values[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_silver_summary_matches_stored_tables(spark, landing):
    for summary in silver_summary(spark, landing.path).collect():
        columns = get_column_types(summary.table_name)
        assert (summary.row_count, summary.column_count) == (
            len(landing[summary.table_name]),
            len(columns),
        )
        assert summary.schema_text == ", ".join(map(":".join, columns.items()))
        assert summary.size_mb > 0
        assert all(str(value) in summary.message for value in summary[:4])


def test_file_inventory_versions_match_weekly_row_counts(spark, landing):
    weekly_counts = Counter(
        row["fetched_at"].isocalendar()[:2] for row in landing["gas_flows"]
    )
    counts_df = (
        table_file_inventory(spark, landing.path).groupBy("version").sum("row_count")
    )
    assert_same_rows(
        counts_df,
        [
            (version, weekly_counts[week])
            for version, week in enumerate(sorted(weekly_counts))
        ],
    )


def carbon_actuals(landing):
    """Return the target intensity by response ID for valid responses, split into (train, test)."""
    splits = {}, {}
    for response in plain.responses(landing, "carbon_intensity"):
        reading = extract_carbon_reading(response)
        start = plain.iso_time(plain.text(reading, "from"))
        if start and plain.elements(plain.get(reading, "generationmix")):
            splits[start >= utc(2024, 10, 15)][response.id] = plain.number(
                plain.get(reading, "intensity", "forecast")
            )
    return splits


def fault_actuals(landing):
    """Return the actual duration in minutes of each incident with a start time, split into (train, test)."""
    splits = {}, {}
    sorted_rows = sorted(
        landing["fault_rows"], key=lambda row: (row["fetched_at"], row["row_id"])
    )
    for incident, rows in plain.group_by(
        sorted_rows, lambda row: row["incidentreference"]
    ).items():
        start = plain.iso_time(rows[0]["creationdatetime"])
        end = plain.iso_time(rows[-1]["restoreddatetime"])
        if incident is not None and start:
            minutes = (
                (end - start) / timedelta(minutes=1) if end and end >= start else None
            )
            splits[start >= utc(2024, 10, 24)][incident] = minutes
    return splits


def compute_error_ratio(predictions, train_actuals, baseline_fn, power):
    """Return the ratio of the model's error to that of a constant baseline computed from the training labels."""
    baseline = baseline_fn(
        [actual for actual in train_actuals.values() if actual is not None]
    )
    errors = [
        (predicted - actual, baseline - actual)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    model_error, baseline_error = (
        fmean(abs(x) ** power for x in series) ** (1 / power) for series in zip(*errors)
    )
    return model_error / baseline_error


@pytest.mark.parametrize(
    ("model", "actuals"),
    [(carbon_intensity_model, carbon_actuals), (fault_duration_model, fault_actuals)],
)
def test_every_holdout_row_has_valid_prediction(spark, landing, model, actuals):
    predictions = rows_of(model(spark, landing.path))
    assert_same_rows([row[:2] for row in predictions], actuals(landing)[1].items())
    assert all(0 <= predicted < math.inf for _, _, predicted in predictions)


def test_carbon_model_outperforms_mean_baseline_on_holdout(spark, sample):
    predictions = rows_of(carbon_intensity_model(spark, sample.path))
    assert (
        compute_error_ratio(predictions, carbon_actuals(sample)[0], fmean, power=2)
        <= 0.25
    )


def test_fault_model_outperforms_median_baseline_on_holdout(spark, sample):
    predictions = rows_of(fault_duration_model(spark, sample.path))
    assert (
        compute_error_ratio(predictions, fault_actuals(sample)[0], median, power=1)
        <= 0.8
    )


def make_carbon_response(response_id, day, shares, forecast):
    mix = [{"fuel": fuel, "perc": share} for fuel, share in zip(KNOWN_FUELS, shares)]
    reading = {
        "from": f"2024-10-{day}",
        "intensity": {"forecast": forecast},
        "generationmix": mix,
    }
    body = json.dumps({"data": [{"data": [reading]}]})
    return {
        "response_id": response_id,
        "poll_id": 0,
        "fetched_at": utc(2024, 10, day),
        "body": body,
    }


def test_carbon_model_trains_only_on_readings_before_cutoff(spark, new_landing, lake):
    new_landing.land(
        carbon_responses=[make_carbon_response(-1, 20, [10, 20], forecast=9_999)]
    )
    assert rows_of(carbon_intensity_model(spark, new_landing.path)) == [
        (-1, 9_999, None)
    ]

    new_landing.land(carbon_responses=[make_carbon_response(0, 10, [0, 0], forecast=0)])
    assert rows_of(carbon_intensity_model(spark, new_landing.path)) == [(-1, 9_999, 0)]

    mixes = [random.Random(seed).sample(range(50), 2) for seed in range(50)]
    readings = [
        make_carbon_response(index + 1, 10, mix, mix[0] + 9 * mix[1])
        for index, mix in enumerate(mixes)
    ]
    new_landing.land(carbon_responses=readings)
    predictions = rows_of(
        carbon_intensity_model(spark, new_landing.path, lake.root.path)
    )
    assert predictions == [(-1, 9_999, pytest.approx(190, abs=0.1))]
    report = lake.table("carbon_model", REPORTS).read().first()
    assert (report.cases, report.rms_error, report.weights["coal"]) == pytest.approx(
        (1, 9_809, 9), abs=0.1
    )


def test_fault_model_predicts_from_single_training_incident(spark, new_landing):
    train_row = {
        "incidentreference": "a",
        "creationdatetime": "2024-10-01",
        "restoreddatetime": "2024-10-01 01:00",
    }
    test_row = {
        "incidentreference": "b",
        "creationdatetime": "2024-10-25",
        "incidentcategory": "never seen",
    }
    rows = [
        row | {"row_id": index, "fetched_at": utc(2024, 10, 26)}
        for index, row in enumerate([train_row, test_row])
    ]
    new_landing.land(fault_rows=rows)
    assert rows_of(fault_duration_model(spark, new_landing.path)) == [
        ("b", None, pytest.approx(60))
    ]


def test_fault_model_fits_high_cardinality_cause_codes(spark, new_landing):
    def make_incident(index):
        cause = index % 4_000
        start = utc(2024, 10, 1 if index < 12_000 else 25)
        end = start + timedelta(minutes=random.Random(cause).randint(10, 1_000))
        fields = {
            "row_id": index,
            "incidentreference": str(index),
            "incidentcategory": str(cause),
        }
        return fields | {
            "fetched_at": end,
            "creationdatetime": start.isoformat(),
            "restoreddatetime": end.isoformat(),
        }

    new_landing.land(fault_rows=[make_incident(index) for index in range(16_000)])
    predictions = rows_of(fault_duration_model(spark, new_landing.path))
    assert (
        compute_error_ratio(predictions, fault_actuals(new_landing)[0], median, power=1)
        <= 0.3
    )
