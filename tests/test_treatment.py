"""Interval joins, drug combinations and recovery by drug, on made-up rows."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labtrail.functions.time import day_number
from labtrail.operators import cohort, intervals, treatment


def test_interval_join_finds_each_pair_once(spark):
    random.seed(1)
    point = lambda: random.choice([None, random.randint(-30, 30), random.randint(0, 90_000)])
    points = [(random.choice("ab"), point()) for _ in range(150)] + [(None, 5), ("a", 7), ("a", 7)]
    spans = [(random.choice("ab"), point(), random.choice([0, 3, 14, 400, 25_000])) for _ in range(80)] + [(None, 0, 9)]
    spans = [(g, a, None if a is None else a + n, i) for i, (g, a, n) in enumerate(spans)] + [("a", 9, 1, -1), ("a", 5, None, -2)]
    found = intervals.join_containing(spark.createDataFrame(points, "g string, x int"),
                                      spark.createDataFrame(spans, "g string, a int, b int, i int"), ["g"], "x", "a", "b")
    expected = Counter((g, x, a, b, i) for g, x in points for h, a, b, i in spans
                       if g is not None and g == h and None not in (x, a, b) and a <= x <= b)
    assert Counter(map(tuple, found.collect())) == expected


def test_one_patient_with_most_rows_forms_no_other_pairs(spark):
    points = spark.range(4000).select(F.lit("Q").alias("g"), F.col("id").alias("x"))
    spans = spark.range(4000).select(F.lit("Q").alias("g"), F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    joined = intervals.join_containing(points, spans, ["g"], "x", "a", "b")
    # No filter is left after the join that would throw pairs away.
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan[:plan.index("Join Inner")] and "<=" not in plan[plan.index("Join Inner"):].splitlines()[0]
    assert joined.count() == 7999


def test_day_numbers_keep_the_order_of_texts(spark):
    texts = ["", " ", "2024", "20240101", "20240102", "2024010", "2024-1-1", "2024:", "ab", "é", "99999999", "05/12/20", "202401011"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", day_number("t").alias("n")).collect()
    numbers = [r.n for r in sorted(rows, key=lambda r: r.t)]
    assert numbers == sorted(numbers)
    assert {r.t: r.n for r in rows}["20240102"] == 20240102


def test_prescriptions_between_odd_day_texts(spark):
    days = ["", "2024", "20240101", "20240115", "2024-1-1", "20240301", "abcdefgh", None]
    recoveries = [("P", a, b) for a, b in itertools.product(days, days)]
    meds = [("P", f"d{i}", day) for i, day in enumerate([*days, "20240101"])]
    found = cohort.meds_between_positive_and_negative(
        spark.createDataFrame(meds, ", ".join(f"{c} string" for c in cohort.MEDICATION_OUTPUT)),
        spark.createDataFrame(recoveries, "patient_id string, positive_day string, ob_dt_cleaned string"))
    expected = Counter(("P", d, day, a, b) for _, d, day in meds for _, a, b in recoveries
                       if None not in (day, a, b) and len(day) == 8 and a <= day <= b)
    assert Counter(map(tuple, found.collect())) == expected


@pytest.mark.parametrize(("patients", "share"), [(60, 0.1), (100, 0.07), (3, 0.01), (1, 0.5), (0, 0.01)])
def test_drug_combinations_match_brute_force(spark, tmp_path, patients, share):
    random.seed(patients)
    drugs = {f"P{i}": random.sample("abcdef", random.randint(1, 5)) for i in range(patients)}
    requests = [(p, random.choice([d, f" {d.upper()} "])) for p, own in drugs.items() for d in own for _ in range(2)]
    requests += [("P0", None), ("P0", " "), ("unknown", "a"), (None, "b")]
    found = treatment.frequent_drug_combinations(
        spark.createDataFrame(requests, "patient_id string, drug string"),
        spark.createDataFrame([(p,) for p in drugs] * 2 + [("no drugs",), (None,)], "patient_id string"), str(tmp_path), share)
    count = lambda chosen: sum(set(chosen) <= set(own) for own in drugs.values())
    expected = {}
    for size in range(2, 7):
        for chosen in itertools.combinations("abcdef", size):
            if (n := count(chosen)) >= 2 and n / patients >= share:
                lift = n / patients
                for drug in chosen:
                    lift /= count([drug]) / patients
                expected[chosen] = (n, n / patients, pytest.approx(lift))
    assert {tuple(r.drugs): (r.patients, r.share, r.lift) for r in found.collect()} == expected
    # Every smaller set of a listed one is listed, with at least as many patients.
    for chosen, (n, *_) in expected.items():
        for smaller in itertools.combinations(chosen, len(chosen) - 1):
            assert len(smaller) < 2 or expected[smaller][0] >= n


def test_recovery_with_and_without_a_drug(spark):
    lab = [(p, "Detected", "20240101") for p in "ABCDE"] + [(None, "Detected", "20240101"), ("F", "Detected", "unknown")]
    lab += [("A", "Notdetected", "20240129"), ("B", "Notdetected", "20240130"), ("C", "Notdetected", "20240102"),
            ("D", "Notdetected", "20240101"), ("A", "Detected", "20240201")]
    requests = [("A", " Drug X", "20240101"), ("A", "drug x", "20240105"), ("B", "DRUG X", "20240115"),
                ("C", "drug x", "20240116"), ("E", "drug y", "20240102"), ("F", "drug x", "20240102"), ("A", None, "20240101")]
    found = treatment.drug_recovery_comparison(
        spark.createDataFrame(lab, "patient_id string, ob_value_noted string, ob_dt_cleaned string"),
        spark.createDataFrame(requests, "patient_id string, drug string, authored_day string"))
    rows = {r.drug: r for r in found.collect()}
    assert rows["drug x"][1:6] == (2, 1, 3, 1, 1.5)
    assert rows["drug x"].ci_low < 1.5 < rows["drug x"].ci_high
    assert rows["drug y"][1:] == (1, 0, 4, 2, 0.0, None, None)
