"""PCA whitening: centre embeddings, rotate them onto their principal axes, scale to unit variance.

Each partition maintains the eigendecomposition of its own vectors incrementally, using the rank-one
updates in :mod:`.spectra`. A tree reduction merges these spectra with the same updates. A second
pass then computes the covariance in the subspace of the leading axes and diagonalises that small
matrix (Rayleigh-Ritz), which removes accumulated rounding error. Only d x d matrices, where d is
the dimension, are shuffled, collected or broadcast, regardless of the number of vectors.

A ``vectors`` DataFrame has a numeric array column ``embedding``. A vector is *invalid* if it is
null or empty, contains a null or non-finite entry, or does not have the most common length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    expr,
    lit,
    size,
    spark_partition_id,
    when,
)

from tripleloom.llm.batches import (
    Batches,
    make_chunked_udf,
    rebatch_by_size,
    list_array,
)
from tripleloom.llm.spectra import Spectrum
from tripleloom.storage.scratch import snapshot
from tripleloom.storage.versions import VersionedFolder

# A spectrum with this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4096
SPECTRA_PER_TASK = 16
BLOCK_BYTES = 32 * 1024**2

_OVERSAMPLING_AXES = 8
# Axes with less than this fraction of the largest variance contain only rounding noise.
_MIN_VARIANCE_RATIO = 1e-13
_SPECTRUM_SCHEMA = "share long, count long, mean binary, values binary, axes binary"
_FIT_SCHEMA = "component long, count long, variance double, vector array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``count`` vectors, using their population covariance.

    The columns of ``axes`` are its unit eigenvectors, sorted by descending ``variances`` and signed
    so that the largest-magnitude entry is positive. Where variances are equal, the choice of
    orthogonal axes is arbitrary.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def save(self, folder: VersionedFolder) -> None:
        """Save the model as the folder's next version, so later vectors can use the same axes.

        Writes a Parquet table with one row per component. Row 0 holds the mean and total variance.
        """
        vectors = np.vstack([self.mean, self.axes.T])
        columns = {
            "component": np.arange(len(vectors)),
            "count": np.full(len(vectors), self.count),
            "variance": np.append(self.total_variance, self.variances),
            "vector": list_array(vectors.ravel(), [len(self.mean)] * len(vectors)),
        }
        model_df = folder.spark.createDataFrame(pa.table(columns), _FIT_SCHEMA)
        folder.replace(model_df.write.format("parquet"))

    @classmethod
    def load(cls, folder: VersionedFolder) -> WhiteningModel:
        """Load the latest model saved to ``folder``. The round trip is bit-exact."""
        table = folder.read(_FIT_SCHEMA).toArrow().sort_by("component")
        if not len(table):
            raise FileNotFoundError(f"No whitening was saved to {folder.location}.")
        vector_array = table["vector"].combine_chunks()
        variances = table["variance"].to_numpy()
        vectors = _to_matrix(vector_array, len(vector_array[0]))
        return cls(
            table["count"][0].as_py(),
            vectors[0],
            vectors[1:].T,
            variances[1:],
            variances[0],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred vectors."""
        return self.axes / np.sqrt(self.variances)

    def transform(self, vector: Column | str) -> Column:
        """Return the whitened components of a vector, or null if the vector is invalid."""
        params_bc = SparkSession.active().sparkContext.broadcast(
            (self.mean, self.matrix)
        )
        project_udf = make_chunked_udf(
            lambda: partial(_project, *params_bc.value), "array<double>"
        )
        return project_udf(
            when(is_valid_vector(vector, len(self.mean)), _to_double_array(vector))
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity."""
        if not len(self.variances):
            return 0.0
        covariance = _compute_covariance(
            _filter_valid_vectors(vectors, len(self.mean)), self.mean, self.matrix
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, components: int | None = None) -> DataFrame:
    """Fit a model and add or replace the ``whitened`` column, keeping all rows and other columns."""
    return vectors.withColumn(
        "whitened", fit_whitening(vectors, components).transform("embedding")
    )


def fit_whitening(
    vectors: DataFrame, components: int | None = None, dimensions: int | None = None
) -> WhiteningModel:
    """Fit the leading ``components`` (default: all) to the valid vectors, including duplicates.

    Zero-variance directions cannot be scaled and are dropped, so fewer than two distinct vectors
    yield no components. Passing ``dimensions`` avoids a scan to infer it.
    """
    dimensions = infer_dimensions(vectors) if dimensions is None else dimensions
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} dimensions, not {dimensions}"
        )
    valid_df = _filter_valid_vectors(vectors, dimensions)
    spectrum = _spectrum_of(valid_df, dimensions)
    rank = int(
        (spectrum.values > _MIN_VARIANCE_RATIO * spectrum.values.max(initial=0)).sum()
    )
    num_components = rank if components is None else min(rank, components)
    total_variance = spectrum.values.sum() / max(spectrum.count, 1)
    axes = np.zeros((dimensions, 0))
    variances = np.zeros(0)
    if num_components:
        basis, _ = np.linalg.qr(
            spectrum.axes[:, ::-1][:, : min(rank, num_components + _OVERSAMPLING_AXES)]
        )
        ritz_values, rotation = np.linalg.eigh(
            _compute_covariance(valid_df, spectrum.mean, basis)
        )
        axes = (basis @ rotation)[:, ::-1][:, :num_components]
        variances = ritz_values[::-1][:num_components]
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(num_components)]
        )
    return WhiteningModel(
        spectrum.count, spectrum.mean, axes, variances, total_variance
    )


def infer_dimensions(vectors: DataFrame) -> int:
    """Return the most common length of the finite, non-empty vectors, or 0 if there are none.

    Ties go to the larger length.
    """
    lengths_df = vectors.where(_is_finite("embedding")).select(
        size("embedding").alias("length")
    )
    counts_df = lengths_df.where("length > 0").groupBy("length").count()
    return counts_df.agg(expr("max(struct(count, length)).length")).first()[0] or 0


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    return (size(vector) == dimensions) & lit(dimensions > 0) & _is_finite(vector)


def _is_finite(vector: Column | str) -> Column:
    """Check that every entry is finite.

    Spark sorts NaN above every number, so ``array_max`` catches it. ``array_contains`` returns null
    if it finds no match and an entry is null, so vectors with null entries never pass.
    """
    entries = _to_double_array(vector)
    infinity = float("inf")
    return (array_max(entries) < infinity) & ~array_contains(entries, -infinity)


def _to_double_array(vector: Column | str) -> Column:
    return (col(vector) if isinstance(vector, str) else vector).cast("array<double>")


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = vectors.where(is_valid_vector("embedding", dimensions))
    return valid_df.select(_to_double_array("embedding").alias("embedding"))


def _spectrum_of(rows: DataFrame, dimensions: int) -> Spectrum:
    with_partition_id = rows.withColumn("share", spark_partition_id())
    spectrum_fn = partial(
        _compute_partition_spectrum, dimensions=dimensions, block_bytes=BLOCK_BYTES
    )
    spectra = snapshot(with_partition_id.mapInArrow(spectrum_fn, _SPECTRUM_SCHEMA))
    while spectra.rows > 1:
        with_group_id = spectra.frame.withColumn(
            "share", expr(f"share DIV {SPECTRA_PER_TASK}")
        )
        partitioned_df = with_group_id.repartition(
            spectra.rows // SPECTRA_PER_TASK + 1, "share"
        )
        sorted_df = partitioned_df.sortWithinPartitions("share", "mean")
        spectra = snapshot(sorted_df.mapInArrow(_merge_spectra, _SPECTRUM_SCHEMA))
    return (
        _deserialize_spectrum(spectra.frame.collect()[0])
        if spectra.rows
        else Spectrum.empty(dimensions)
    )


def _compute_partition_spectrum(
    batches: Batches, dimensions: int, block_bytes: int
) -> Batches:
    spectrum = Spectrum.empty(dimensions)
    partition_id = None
    for block in _blocks(batches, block_bytes):
        spectrum.add(_to_matrix(block["embedding"], dimensions))
        partition_id = block["share"][0].as_py()
    if spectrum.count:
        yield _serialize_spectrum(partition_id, spectrum)


def _blocks(batches: Batches, block_bytes: int) -> Batches:
    """Rebatch rows into blocks of about ``block_bytes``, regardless of Spark's batch size."""
    pending = []
    for chunk in rebatch_by_size(batches, block_bytes // 8):
        pending.append(chunk)
        if sum(batch.nbytes for batch in pending) >= block_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _merge_spectra(batches: Batches) -> Batches:
    group_id = merged = None
    for row in _one_by_one(batches):
        if row["share"] == group_id:
            merged.combine(_deserialize_spectrum(row))
            continue
        if merged:
            yield _serialize_spectrum(group_id, merged)
        group_id = row["share"]
        merged = _deserialize_spectrum(row)
    if merged:
        yield _serialize_spectrum(group_id, merged)


def _one_by_one(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _serialize_spectrum(share: int, spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        name: [getattr(spectrum, name).tobytes()] for name in ("mean", "values", "axes")
    }
    return pa.record_batch({"share": [share], "count": [spectrum.count]} | arrays)


def _deserialize_spectrum(row) -> Spectrum:
    mean, values, axes = (
        np.frombuffer(row[name]).copy() for name in ("mean", "values", "axes")
    )
    return Spectrum(row["count"], mean, values, axes.reshape(len(mean), -1))


def _compute_covariance(
    rows: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of the rows projected onto ``basis``, aggregated across partitions."""
    params_bc = rows.sparkSession.sparkContext.broadcast((centre, basis))
    width = basis.shape[1] + 1

    def compute_partition_moments(batches: Batches) -> Batches:
        local_centre, local_basis = params_bc.value
        moments = np.zeros((width, width))
        for chunk in rebatch_by_size(batches):
            projected = (
                _to_matrix(chunk["embedding"], len(local_centre)) - local_centre
            ) @ local_basis
            augmented = np.column_stack([projected, np.ones(len(chunk))])
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    by_cell = rows.mapInArrow(
        compute_partition_moments, "cell long, moment double"
    ).groupBy("cell")
    cell_sums = by_cell.agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((width, width))
    moments.flat[cell_sums["cell"].to_numpy()] = cell_sums["moment"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _project(mean: np.ndarray, matrix: np.ndarray, vectors: pa.Array) -> pa.Array:
    is_not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
    whitened = (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ matrix
    whitened_array = list_array(whitened.ravel(), is_not_null * matrix.shape[1])
    return whitened_array.take(pa.array(np.arange(len(vectors)), mask=~is_not_null))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)
