"""Components of wide vectors, the study map and quantile buckets, against NumPy on made-up rows."""

import numpy as np
from assocflow.operators.features import fit_pca
from assocflow.plans.variants import study_genome_map


def _components(x, k):
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    vals, vecs = vals[::-1][:k], vecs[:, ::-1][:, :k]
    return vals, vecs * np.sign(vecs[np.abs(vecs).argmax(axis=0), np.arange(k)])


def test_components_of_five_hundred_columns(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 4)) * [9, 6, 4, 2] @ rng.normal(size=(4, 500)) + rng.normal(size=(400, 500)) * 0.1 + 3
    table = spark.createDataFrame([(i, r) for i, r in enumerate(x.tolist())], "id int, scaled array<double>").repartition(5)
    model = fit_pca(table, "scaled", 4)
    vals, vecs = _components(x, 4)
    np.testing.assert_allclose(model.eigenvalues, vals, rtol=1e-8)
    np.testing.assert_allclose(np.array(model.components), vecs, atol=1e-7)
    found = {r["id"]: list(r)[1:] for r in table.select("id", *model.projection("scaled")).collect()}
    np.testing.assert_allclose([found[i] for i in range(400)], x @ vecs, atol=1e-5)


def test_study_map_equals_numpy(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"S{rng.integers(40)}", f"{rng.integers(1, 15) ** 2 // 14}p{rng.integers(3)}") for i in range(900)]
    rows += rows[:50] + [(9999, "S1", None)]
    found = study_genome_map(spark.createDataFrame(rows, "association_id long, study_accession string, region string")).collect()
    kept = {r for r in rows if r[2]}
    regions, studies = sorted({r[2] for r in kept}), sorted({r[1] for r in kept})
    counts = np.zeros((len(studies), len(regions)))
    for _, study, region in kept:
        counts[studies.index(study), regions.index(region)] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    got = {r["study_accession"]: r for r in found}
    assert [got[s]["associations"] for s in studies] == counts.sum(axis=1).tolist() and len(found) == len(studies)
    np.testing.assert_allclose([list(got[s])[2:] for s in studies], shares @ _components(shares, 11)[1], atol=1e-8)
    few = study_genome_map(spark.createDataFrame([(1, "S1", "a"), (2, "S2", "b")], "association_id long, study_accession string, region string"))
    assert all(r["pc_1"] is not None and r["pc_3"] is None for r in few.collect())
