"""Leads against a plain greedy loop; pooled effects, shared variants and cohorts on hand-made rows."""

import math
import random

from assocflow.plans.variants import ancestry_coverage, lead_associations, pooled_effects
from assocflow.schema import KEY

SCHEMA = f"{KEY} long, disease_trait string, chr_id string, chr_pos string, pvalue_mlog double, members string"


def _greedy(rows, distance):
    """The leads of made-up rows, found one after the other."""
    leads = {}
    strength = lambda r: -math.inf if r[4] is None or math.isnan(r[4]) else r[4]
    for r in sorted({r[0]: r for r in rows}.values(), key=lambda r: (-strength(r), r[0])):
        if r[1] is None or r[2] is None or not (r[3] or "").isascii() or not (r[3] or "").isdigit():
            continue
        near = [l for l in leads.values() if tuple(l[1:3]) == r[1:3] and abs(int(l[3]) - int(r[3])) <= distance]
        leads.setdefault(near[0][0] if near else r[0], [*r, 0])[5] += 1
    return {i: (l[1], l[2], int(l[3]), l[5]) for i, l in leads.items()}


def _leads(spark, rows, distance=500_000):
    found = lead_associations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), distance).collect()
    assert len({r[KEY] for r in found}) == len(found)
    return {r[KEY]: (r["disease_trait"], r["chr_id"], r["position"], r["members"]) for r in found}


def test_leads_equal_a_greedy_loop(spark):
    rng = random.Random(3)
    # One trait holds most rows; significances repeat, so ids decide many ties.
    rows = [
        (i, rng.choice(["big"] * 8 + ["small", None]), rng.choice(["1", "1", "X", None]), str(rng.randrange(30_000_000)), float(rng.randrange(9)))
        for i in range(3000)
    ]
    rows += [(9000 + i, "odd", "1", p, s) for i, (p, s) in enumerate([("5", math.nan), ("500005", None), ("500006", 1.0), ("1;2", 9.0), ("x", 9.0), (None, 9.0), ("", 9.0), ("7\n", 9.0)])]
    rows += rows[:500]
    assert _leads(spark, rows) == _greedy(rows, 500_000)


def test_leads_of_a_rising_chain(spark):
    """Made-up rows that each wait for their neighbour's decision."""
    rows = [(i, "t", "1", str(i * 400_000), float(i)) for i in range(12)]
    assert _leads(spark, rows) == _greedy(rows, 500_000)
    assert _leads(spark, []) == {}


def test_pooled_effects_by_hand(spark):
    rows = [
        # Made-up studies of one allele: odds ratios of 1 and e, both with a standard error of 1/1.96 of a log unit.
        (1, "rs1-A", "t", "S1", 5.0, 1.0, f"[{math.exp(-1):.9f}-{math.exp(1):.9f}]"),
        (2, "rs1-A", "t", "S2", 5.0, math.e, f"[1.0-{math.exp(2):.9f}]"),
        (3, "rs1-A", "t", "S2", 4.0, 50.0, "[40-60]"),
        (4, "rs1-A", "t", "S1", 5.0, 2.0, "[1-3] kg decrease"),
        (5, "rs1-A", "t", "S2", 5.0, 2.0, "[1-3] kg increase"),
        (6, "rs1-?", "t", "S3", 5.0, 2.0, "[1-3]"),
        (7, "rs2-A", "t", "S3", 5.0, 2.0, "[NR]"),
        (8, "rs1-A", "t", "S3", 5.0, math.nan, "[1-3]"),
        (9, "rs1-A", "t", "S4", 5.0, 2.0, "[-1-3]"),
    ]
    schema = "association_id long, strongest_snp_risk_allele string, mapped_trait string, study_accession string, pvalue_mlog double, or_or_beta double, ci_95_text string"
    found = {r["unit"]: r for r in pooled_effects(spark.createDataFrame(rows + rows[:1], schema)).collect()}
    assert sorted(found) == ["kg", "odds ratio"]
    se = 2 / 3.92
    assert found["odds ratio"]["studies"] == 2 and abs(found["odds ratio"]["effect"] - 0.5) < 1e-6
    assert abs(found["odds ratio"]["se"] - se / math.sqrt(2)) < 1e-6
    assert abs(found["odds ratio"]["i2"] - max(0, 1 - 1 / (0.5 / se**2))) < 1e-6
    assert abs(found["kg"]["effect"]) < 1e-12 and abs(found["kg"]["i2"] - (1 - 1 / (8 / se**2))) < 1e-6


def test_cohorts_by_hand(spark):
    text = "1,234 East Asian ancestry cases, up to 500 individuals, no number, 1234567890123456 European ancestry"
    rows = [("t", "S1", text), ("t", "S1", text), ("t", "S2", "66 East Asian ancestry"), (None, "S1", "0 people"), ("u", "S1", None)]
    found = ancestry_coverage(spark.createDataFrame(rows, "mapped_trait string, study_accession string, initial_sample_size string"))
    got = {tuple(r) for r in found.collect()}
    assert got == {("t", "East Asian", 2, 1300, 1300 / 1800), ("t", None, 1, 500, 500 / 1800), (None, None, 1, 0, None)}
