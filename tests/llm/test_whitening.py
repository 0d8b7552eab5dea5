"""Test incremental spectra and whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from tests.llm.samples import CONFLICTING_COLUMNS, collect_by_id, with_clashes
from tripleloom.frames import create_local_df
from tripleloom.llm import jobs, whitening
from tripleloom.llm.spectra import Spectrum, solve_secular_equation
from tripleloom.llm.whitening import WhiteningModel, fit_whitening, whiten
from tripleloom.storage.outputs import Outputs

RNG = np.random.default_rng(1)
POINT_CLOUDS = {
    "even": RNG.normal(size=(150, 24)),
    "far from the origin": RNG.integers(-30, 30, (150, 12)) + 1e6,
    "steep": RNG.normal(size=(150, 10)) * 10.0 ** -np.arange(10),
    "flat": RNG.normal(size=(90, 3)) @ RNG.normal(size=(3, 9)),
    "equal variances": np.vstack([np.eye(8), -np.eye(8)] * 3),
    "nearly equal variances": np.vstack([np.eye(8), -np.eye(8)])
    + RNG.normal(size=(16, 8)) / 1e14,
    "fewer rows than dimensions": RNG.normal(size=(5, 20)),
    "one dimension": RNG.normal(size=(20, 1)),
    "tiny": RNG.normal(size=(30, 5)) * 1e-38,
    "huge": RNG.normal(size=(30, 5)) * 1e38,
    "all alike": np.full((9, 4), 0.1),
}


def make_vectors_df(spark, vectors, element_type: str = "double"):
    return create_local_df(
        spark, list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    )


def reference_whitening(train_rows: np.ndarray, rows: np.ndarray, components: int):
    eigenvalues, axes = np.linalg.eigh(np.cov(train_rows.T, bias=True))
    variance_ratios = (eigenvalues / eigenvalues.sum())[::-1][:components]
    axes = axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(components)])
    return (rows - train_rows.mean(axis=0)) @ axes / np.sqrt(
        eigenvalues[::-1][:components]
    ), variance_ratios


@pytest.mark.parametrize("name", POINT_CLOUDS)
@pytest.mark.parametrize("block_rows", [1, 40])
def test_merged_incremental_spectra_match_dense_eigendecomposition(name, block_rows):
    points = POINT_CLOUDS[name]
    merged = Spectrum.empty(points.shape[1])
    for partition in np.array_split(points, 3):
        partial = Spectrum.empty(points.shape[1])
        for start in range(0, len(partition), block_rows):
            partial.add(partition[start : start + block_rows])
        merged.combine(partial)
    centred = points - points[0] - (points - points[0]).mean(axis=0)
    scatter = centred.T @ centred
    tolerances = {"rtol": 0, "atol": 1e-10 * np.abs(scatter).max()}
    assert merged.count == len(points)
    np.testing.assert_allclose(merged.values, np.linalg.eigvalsh(scatter), **tolerances)
    np.testing.assert_allclose(
        merged.axes * merged.values @ merged.axes.T, scatter, **tolerances
    )
    np.testing.assert_allclose(
        merged.axes.T @ merged.axes, np.eye(len(scatter)), atol=1e-12
    )


def test_secular_equation_solves_known_and_near_pole_roots():
    assert sum(
        solve_secular_equation(np.array([0.0, 2.0]), np.array([2.0, 1.0]))
    ) == pytest.approx([1, 4])
    origins, offsets = solve_secular_equation(
        np.array([0.0, 1.0]), np.array([0.5, 1e-28])
    )
    assert origins[1] == 1 and offsets[1] == pytest.approx(2e-28, rel=1e-12, abs=0)


def test_tree_aggregation_across_partitions_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SPECTRA_PER_TASK", 3)
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 2000)
    points = RNG.normal(size=(600, 12)) @ RNG.normal(size=(12, 12)) + 1e6
    actual = collect_by_id(
        whiten(make_vectors_df(spark, points.tolist()).repartition(11), 3), "vec_id"
    )
    expected, _ = reference_whitening(points, points, 3)
    np.testing.assert_allclose(
        [actual[n]["whitened"] for n in range(600)], expected, atol=1e-8
    )


def test_refinement_corrects_perturbed_eigenvectors(spark, monkeypatch):
    original_spectrum_of = whitening._spectrum_of

    def compute_perturbed_spectrum(*args):
        spectrum = original_spectrum_of(*args)
        spectrum.axes += RNG.normal(size=spectrum.axes.shape) / 100
        return spectrum

    monkeypatch.setattr(whitening, "_spectrum_of", compute_perturbed_spectrum)
    vectors_df = make_vectors_df(spark, RNG.normal(size=(100, 6)).tolist())
    model = fit_whitening(vectors_df)
    assert (
        model.identity_error(vectors_df)
        < 1e-12
        < 0.01
        < model.identity_error(vectors_df.limit(30))
    )


def test_invalid_vectors_yield_null_and_zero_variance_components_are_dropped(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1.0] * 3,
    ]
    vectors_df = make_vectors_df(
        spark, [[1.0, 7.0], [1.0, 7.0], [3.0, 7.0], [3.0, 7.0], *invalid_vectors]
    )
    whitened_df = whiten(with_clashes(vectors_df))
    results = [
        row["whitened"]
        for _, row in sorted(collect_by_id(whitened_df, "vec_id").items())
    ]
    assert results == [pytest.approx([sign]) for sign in (-1, -1, 1, 1)] + [None] * len(
        invalid_vectors
    )
    assert whitened_df.columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "whitened",
    ]


@pytest.mark.parametrize("vectors", [[], [None, []], [[1, 2], [1, 2]]])
def test_report_is_empty_with_fewer_than_two_distinct_vectors(spark, vectors):
    assert (
        jobs.build_whitening_report(make_vectors_df(spark, vectors, "long")).collect()
        == []
    )


def test_report_deduplicates_vectors_before_fitting(spark):
    distinct = RNG.integers(-40, 40, (60, 20)) + 10**6
    rows = np.vstack([distinct, distinct[[0] * 30]])
    vectors_df = make_vectors_df(spark, [*rows.tolist(), None, [None] * 20], "long")
    report = (
        jobs.build_whitening_report(with_clashes(vectors_df))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: report[name].to_numpy().reshape(90, 16) for name in report.column_names
    }
    whitened, explained = reference_whitening(distinct, rows, 16)
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == 60).all()
    assert (
        actual["deviation"].T == ((60 * rows - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(actual["whitened"], whitened, atol=1e-9)
    np.testing.assert_allclose(actual["explained"][0], explained, rtol=1e-9)
    assert 0 < actual["identity_error"].max() == actual["identity_error"].min() < 1e-12


def test_saved_model_round_trips_exactly_even_without_components(spark, tmp_path):
    folder = Outputs(spark, tmp_path).folder("whitening")
    with pytest.raises(FileNotFoundError):
        WhiteningModel.load(folder)
    for vectors in (POINT_CLOUDS["steep"].tolist(), [[1.0, 2.0]], []):
        model = fit_whitening(make_vectors_df(spark, vectors), components=3)
        model.save(folder)
        for name, value in vars(WhiteningModel.load(folder)).items():
            np.testing.assert_array_equal(value, getattr(model, name), strict=True)


def test_new_embeddings_are_whitened_with_saved_model(spark, tmp_path):
    points = POINT_CLOUDS["even"]
    out_dir = str(tmp_path / "out")
    for name, rows in (("first", points[:100]), ("later", points[100:])):
        vectors_df = make_vectors_df(spark, rows.tolist(), "float")
        vectors_df.write.parquet(str(tmp_path / name / "embeddings.parquet"))
    jobs.whitened_embeddings(spark, str(tmp_path / "first"), 4, out_dir)
    whitened_df = jobs.whitened_embeddings(
        spark, str(tmp_path / "later"), fitted_in=out_dir
    )
    actual = [
        row["whitened"]
        for _, row in sorted(collect_by_id(whitened_df, "vec_id").items())
    ]
    stored = points.astype(np.float32).astype(float)
    np.testing.assert_allclose(
        actual, reference_whitening(stored[:100], stored[100:], 4)[0], atol=1e-9
    )


def test_job_whitens_every_embedding(spark, corpus_dir):
    actual = jobs.whitened_embeddings(spark, corpus_dir, components=4).toArrow()[
        "whitened"
    ]
    if whitened := actual.drop_null().to_pylist():
        np.testing.assert_allclose(
            np.cov(np.array(whitened).T, bias=True), np.eye(4), atol=1e-12
        )
    assert len(actual) == spark.read.parquet(f"{corpus_dir}/embeddings.parquet").count()
