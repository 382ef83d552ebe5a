"""Test models against baselines on held-out facilities, and with insufficient training data."""

import hashlib
import math
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest

from starloom.plans.learning.agency_match import learn_agency_match
from starloom.plans.learning.facilities import (
    learn_facility_level,
    learn_facility_segments,
    learn_missing_doctors,
)
from starloom.plans.learning.missing_services import learn_missing_services
from starloom.register.fields import COUNT_FIELDS, DOCTORS, LEVELS
from tests.brute_force import services_by_facility
from tests.support import (
    collect_dicts,
    record,
    run_named_query,
    collect_tuples,
    write_rows,
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(code):
    return digest(code or "")[0] in "0123"


def test_level_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = collect_tuples(learn_facility_level(spark, sample_dir))
    assert all(
        held_out == is_held_out(code) and pred in LEVELS
        for code, _, held_out, pred in rows
    )
    test_set = [
        (label, pred) for _, label, held_out, pred in rows if held_out and label
    ]
    baseline_accuracy = max(Counter(label for label, _ in test_set).values()) / len(
        test_set
    )
    assert fmean(label == pred for label, pred in test_set) >= baseline_accuracy + 0.08


def test_doctor_count_model_beats_median_baseline(spark, sample_dir):
    rows = collect_tuples(
        learn_missing_doctors(spark, sample_dir).where("stated_doctors IS NOT NULL")
    )
    train_median = median(label for _, label, held_out, _ in rows if not held_out)
    labels, preds = np.log1p([(row[1], row[3]) for row in rows if row[2]]).T
    assert (
        abs(preds - labels).mean()
        <= 0.85 * abs(math.log1p(train_median) - labels).mean()
    )


def test_predicts_very_large_doctor_counts(spark, data_dir):
    profiles = [
        {DOCTORS: "2", "ownership": "Private"},
        {DOCTORS: "8000", "ownership": "Public"},
    ]
    records = [record(n, facility_code=f"F{n}", **profiles[n % 2]) for n in range(80)]
    write_rows(data_dir, "facility_records", records)
    for _, label, _, pred in collect_tuples(learn_missing_doctors(spark, data_dir)):
        assert pred == pytest.approx(label, rel=0.2)


@pytest.mark.parametrize(
    ("job", "other_label"),
    [
        (learn_facility_level, {"facility_level": "Tertiary"}),
        (learn_missing_doctors, {DOCTORS: "77"}),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, odd_rows, odd_dir, data_dir, job, other_label
):
    relabelled = [
        {**row, **other_label} if is_held_out(row["facility_code"]) else row
        for row in odd_rows["facility_records"]
    ]
    write_rows(data_dir, "facility_records", relabelled)
    before, after = (
        {row[0]: row[-1] for row in collect_tuples(job(spark, path))}
        for path in (odd_dir, data_dir)
    )
    assert None not in before.values() and after == pytest.approx(before)


def test_segments_have_low_inertia_and_are_numbered_by_size(spark, sample_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(learn_facility_segments(spark, sample_dir))
    }
    facilities = run_named_query("facilities", sample_dir)
    features = np.log1p(
        [[row[name] or 0 for name in COUNT_FIELDS] for row in facilities]
    )
    segments, distances = np.array(
        [actual[row["facility_code"]] for row in facilities]
    ).T
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in segments]
    )
    assert distances == pytest.approx(np.linalg.norm(features - centroids, axis=1))
    assert (distances**2).sum() <= 0.57 * ((features - features.mean(0)) ** 2).sum()
    sizes = [(segments == segment).sum() for segment in range(1, 7)]
    assert sizes == sorted(sizes, reverse=True) and sum(sizes) == len(actual) == len(
        facilities
    )


def test_agency_match_meets_f1_threshold(spark, sample_dir):
    rows = [
        row
        for row in collect_dicts(learn_agency_match(spark, sample_dir))
        if row["held_out"]
    ]
    confusion = Counter((row["is_same"], row["match_score"] >= 0.5) for row in rows)
    true_positives = confusion[True, True]
    errors = confusion[True, False] + confusion[False, True]
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85


def test_held_out_review_labels_do_not_leak(spark, odd_rows, odd_dir, data_dir):
    reviews = [
        (
            {**review, "is_same": not review["is_same"]}
            if is_held_out(review["facility_code"]) and review["is_same"] is not None
            else review
        )
        for review in odd_rows["match_reviews"]
    ]
    for table in ("facility_records", "agency_entries"):
        write_rows(data_dir, table, odd_rows[table])
    write_rows(data_dir, "match_reviews", reviews)
    before, after = (
        {row[:2]: row[-1] for row in collect_tuples(learn_agency_match(spark, path))}
        for path in (odd_dir, data_dir)
    )
    assert after == pytest.approx(before)


def test_each_reviewed_pair_is_scored_once_with_latest_label(spark, odd_rows, odd_dir):
    codes = {row["facility_code"] for row in run_named_query("facilities", odd_dir)}
    latest_labels = {
        (review["entry_id"], review["facility_code"]): review["is_same"]
        for review in sorted(
            odd_rows["match_reviews"], key=lambda review: review["reviewed_at"]
        )
        if review["is_same"] is not None and review["facility_code"] in codes
    }
    rows = collect_tuples(learn_agency_match(spark, odd_dir))
    assert (
        len(rows) == len(latest_labels)
        and {row[:2]: row[2] for row in rows} == latest_labels
    )
    assert all(0 <= row[-1] <= 1 for row in rows)


def get_validated_suggestions(spark, data_dir):
    """Validate and yield the (observed, held-out, suggested) services for each facility."""
    services = services_by_facility(data_dir)
    counts = Counter(name for names in services.values() for name in names)
    common = {name for name, count in counts.items() if 100 * count >= len(services)}
    rows = collect_tuples(learn_missing_services(spark, data_dir))
    assert len(rows) == sum(bool(names & common) for names in services.values())
    for code, held_out, *suggestions in rows:
        offered = sorted(services[code] & common, key=lambda name: digest(code + name))
        assert held_out == (
            offered[0] if is_held_out(code) and len(offered) > 1 else None
        )
        observed = set(offered) - {held_out}
        suggested = set(suggestions) - {None}
        assert suggested <= common - observed and len(suggested) == min(
            3, len(common - observed)
        )
        yield observed, held_out, suggested


def test_suggestions_beat_popularity_baseline(spark, sample_dir):
    rows = list(get_validated_suggestions(spark, sample_dir))
    ranked = Counter(
        name for observed, _, _ in rows for name in sorted(observed)
    ).most_common()
    hit_deltas = [
        (held_out in suggested)
        - (held_out in [name for name, _ in ranked if name not in observed][:3])
        for observed, held_out, suggested in rows
        if held_out
    ]
    assert fmean(hit_deltas) >= 0.08


def test_suggestions_for_edge_case_service_lists(spark, odd_dir):
    assert list(get_validated_suggestions(spark, odd_dir))


@pytest.mark.parametrize("facilities", [0, 12])
@pytest.mark.parametrize(
    "job",
    [
        learn_facility_level,
        learn_missing_doctors,
        learn_facility_segments,
        learn_missing_services,
    ],
)
def test_handles_empty_or_uninformative_training_data(spark, data_dir, job, facilities):
    constant_fields = {DOCTORS: "0", "medical_services": "['Births']"}
    records = [
        record(
            n, facility_code=f"F{n}", facility_level=LEVELS[n % 2], **constant_fields
        )
        for n in range(facilities)
    ]
    write_rows(data_dir, "facility_records", [*records, record(99)])
    assert len(collect_tuples(job(spark, data_dir))) == facilities
