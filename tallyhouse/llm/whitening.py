"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

A single pass aggregates each task's vectors into moments, which are merged on the executors. Only
the final d x d matrix is collected to the driver, where ``spectral`` computes the principal
components. These are broadcast and applied without a shuffle.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.spectral import eigenpairs, rounding_tolerance
from tallyhouse.llm.tasks import map_slices, iter_slices
from tallyhouse.storage import SharedPath
from tallyhouse.task_files import open_stream, publish_file

# Larger values are treated as infinite, since sums of their fourth powers could overflow.
_MAX_ABS_VALUE = "1e60D"
_MOMENTS_SCHEMA = "n long, sums array<double>, scatter array<double>"
# Average number of matrices merged by each task in the tree aggregation.
FAN_IN = 32


class Moments(NamedTuple):
    """The count, per-dimension sums and scatter matrix of a set of vectors."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments, centering first so that a large mean does not cost precision."""
        centered = vectors - vectors.mean(axis=0)
        return cls(len(vectors), vectors.sum(axis=0), centered.T @ centered)

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = self.mean - other.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n, self.sums + other.sums, self.scatter + other.scatter + between_scatter
        )

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalized by ``n``)."""
        return self.scatter / max(self.n, 1)


def filter_finite_vectors(
    rows: DataFrame, column: str = "embedding", size: int | None = None
) -> DataFrame:
    """Keep rows whose vector is non-empty, has only finite values and matches ``size`` if given."""
    size_filter = f"size(`{column}`) > 0" + (
        "" if size is None else f" AND size(`{column}`) = {size:d}"
    )
    return rows.where(
        f"{size_filter} AND forall(`{column}`, x -> abs(double(x)) < {_MAX_ABS_VALUE})"
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _vector_bytes(rows: pa.RecordBatch) -> np.ndarray:
    return 8 * rows.columns[-1].value_lengths().to_numpy()


def _reduce_moments(partials: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
    partials = iter(partials)
    for first in partials:
        n, *arrays = reduce(Moments.merged, partials, first)
        list_arrays = [
            to_list_array(values.ravel(), np.array([values.size])) for values in arrays
        ]
        yield pa.record_batch([[n], *list_arrays], list(Moments._fields))


def _read_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for n, sums, scatter in zip(*batch.columns):
            scatter_matrix = scatter.values.to_numpy().reshape(len(sums), -1)
            yield Moments(n.as_py(), sums.values.to_numpy(), scatter_matrix)


def _tasks_per_level(n_tasks: int, fan_in: int) -> Iterator[int]:
    while n_tasks > 1:
        yield n_tasks
        n_tasks = math.ceil(n_tasks / fan_in)
    yield 1


def moments(rows: DataFrame, column: str, size: int, fan_in: int = FAN_IN) -> Moments:
    """Compute the moments of the vectors of length ``size`` that pass ``filter_finite_vectors``.

    Uses a tree aggregation that starts with one task per core and shrinks by a factor of ``fan_in``
    per level, so that no task has to read a matrix from every core of a large cluster.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _reduce_moments(
            Moments.of(_to_matrix(batch[0]))
            for batch in iter_slices(batches, _vector_bytes)
        )

    def merge_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_moments(_read_moments(batches))

    partials = filter_finite_vectors(rows.select(column), column, size).mapInArrow(
        compute_partial_moments, _MOMENTS_SCHEMA
    )
    for n_tasks in _tasks_per_level(
        rows.sparkSession.sparkContext.defaultParallelism, fan_in
    ):
        partials = partials.repartition(n_tasks).mapInArrow(
            merge_moments, _MOMENTS_SCHEMA
        )
    empty_moments = Moments(0, np.zeros(size), np.zeros((size, size)))
    return next(_read_moments(partials.toArrow().to_batches()), empty_moments)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: ``moments``, principal ``components`` as columns, and their ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def load(cls, path: SharedPath) -> WhiteningModel:
        with open_stream(path.qualified()) as file, np.load(file) as arrays:
            fitted_moments = Moments(
                int(arrays["n"]), arrays["sums"], arrays["scatter"]
            )
            return cls(fitted_moments, arrays["variances"], arrays["components"])

    def save(self, path: SharedPath) -> None:
        """Save the model as one ``.npz`` file so the same transform can be applied to new vectors."""
        arrays = {"variances": self.variances, "components": self.components}
        np.savez(buffer := io.BytesIO(), **self.moments._asdict(), **arrays)
        with publish_file(path.qualified()) as file:
            file.write(buffer.getbuffer())

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def whiten(
        self,
        rows: DataFrame,
        column: str = "embedding",
        keep: Sequence[str] = ("vec_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns and ``whitened``, dropping rows that fitting would skip."""
        projection = self.components / np.sqrt(self.variances)
        broadcast_params = rows.sparkSession.sparkContext.broadcast(
            (self.moments.mean, projection)
        )

        def whiten_vectors(batch: pa.RecordBatch) -> dict:
            mean, matrix = broadcast_params.value
            whitened = (_to_matrix(batch.columns[-1]) - mean) @ matrix
            list_array = to_list_array(
                whitened.ravel(), np.full(len(batch), whitened.shape[1])
            )
            return dict(zip(keep, batch.columns)) | {"whitened": list_array}

        valid_df = filter_finite_vectors(rows, column, len(self.components))
        schema = rows.select(
            *keep, F.lit(None).cast("array<double>").alias("whitened")
        ).schema
        vectors = valid_df.select(
            *keep, F.col(column).cast("array<double>").alias("whitened")
        )
        return map_slices(vectors, whiten_vectors, schema.toDDL(), _vector_bytes)

    def identity_error(self, whitened: DataFrame) -> float:
        """Return the max absolute deviation of the whitened covariance from the identity matrix."""
        size = len(self.variances)
        covariance = moments(whitened, "whitened", size).covariance
        return float(np.abs(covariance - np.eye(size)).max(initial=0))


def fit_whitening(
    rows: DataFrame,
    n_components: int | None = None,
    column: str = "embedding",
    size: int | None = None,
) -> WhiteningModel:
    """Fit a whitening model on ``rows``, keeping the top ``n_components`` (default: all).

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or are not of
    length ``size``. ``size`` defaults to the most common length (the smallest on ties), which takes
    an extra pass to find. Duplicate rows are all counted, ids may be null, and extra columns are
    ignored. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    Zero-variance directions cannot be whitened, so empty input or a single distinct vector yields no
    components. Each task holds one slice of vectors and a few ``size`` x ``size`` matrices in memory.
    """
    vectors = rows.select(F.col(column).cast("array<double>").alias("vector"))
    if size is None:
        size_counts = (
            filter_finite_vectors(vectors, "vector")
            .groupBy(F.size("vector").alias("size"))
            .count()
        )
        size = next(iter(size_counts.sort(F.desc("count"), "size").first() or [0]))
    fitted_moments = moments(vectors, "vector", size)
    variances, components = eigenpairs(fitted_moments.covariance, n_components)
    # Centering adds rounding error proportional to the mean, which shows up as spurious variance.
    noise_floor = (
        rounding_tolerance(fitted_moments.covariance)
        + rounding_tolerance(fitted_moments.mean) ** 2
    )
    return WhiteningModel(
        fitted_moments,
        variances[variances > noise_floor],
        components[:, variances > noise_floor],
    )
