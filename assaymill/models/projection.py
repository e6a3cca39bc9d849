"""Principal component analysis (PCA) of a cleaned feature, using subspace iteration.

The covariance matrix is never built. A small set of basis vectors is stored as a table
with one row per key, and each iteration multiplies it by the sparse data matrix and its
transpose. Only the small Gram matrix is collected to the driver, so a feature can have
any number of keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, zip_with

from assaymill.operators import cleaning
from assaymill.operators.skew import with_join_hint
from assaymill.scratch import discard, materialise, materialise_and_count
from assaymill.sources.artefacts import save_table

# Extra basis vectors beyond the requested components. More means fewer iterations.
OVERSAMPLING_AXES = 30
# Convergence threshold for the residual norm, relative to the largest eigenvalue.
TOLERANCE = 1e-10


def _weighted_vector_sum(weight: str, vector: str, length: int) -> Column:
    terms = (f"sum({weight} * {vector}[{i}])" for i in range(length))
    return expr(f"array({', '.join(terms)})")


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _multiply_by_matrix(vectors: Column, matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        product = (_to_matrix(rows, len(matrix)) @ matrix).ravel()
        offsets = np.arange(0, len(product) + 1, matrix.shape[1], np.int32)
        return pa.ListArray.from_arrays(offsets, product)

    return multiply(vectors)


def _gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix ``A.T @ A`` of a matrix stored as one array per row."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _to_matrix(batch[0], width)
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = vectors.mapInArrow(compute_partial_gram, "cell long, part double")
    cells = partial_sums.groupBy("cell").sum("part").toArrow().sort_by("cell")
    return cells[1].to_numpy().reshape(width, width)


def _standardise(entries: DataFrame, n_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Return the scaled entries, the per-key statistics and the number of keys.

    The standardised value is ``x - shift``, where ``x`` is 0 for a missing entry.
    Storing the shift separately keeps the matrix sparse. Keys present in every compound
    are centred directly and need no shift.
    """
    variance_term = f"var_pop(amount) + pow(avg(amount), 2) * (1 - count(*) / {n_rows})"
    key_stats, width = materialise_and_count(
        entries.groupBy("idx")
        .agg(
            expr(f"sum(amount) / {n_rows} AS mean"),
            expr(
                f"sqrt(count(*) * ({variance_term}) / {max(n_rows - 1, 1)}) AS deviation"
            ),
            expr(f"count(*) = {n_rows} AS is_full"),
        )
        .selectExpr("*", "if(is_full, 0, mean / deviation) AS shift")
    )
    scaled_sql = "(amount - if(is_full, mean, 0)) / deviation AS x"
    scaled = entries.join(with_join_hint(key_stats), "idx").selectExpr(
        "compound_id", "idx", scaled_sql
    )
    return materialise(scaled), key_stats, width


def _project_onto_axes(
    entries: DataFrame, axes: DataFrame, n_axes: int
) -> tuple[DataFrame, list]:
    """Return each compound's uncentred projection (``point``) and their centroid."""
    (centroid,) = axes.select(_weighted_vector_sum("shift", "axes", n_axes)).first()
    joined = entries.join(with_join_hint(axes.select("idx", "axes")), "idx")
    point = _weighted_vector_sum("x", "axes", n_axes).alias("point")
    return joined.groupBy("compound_id").agg(point), centroid


def _with_covariance_products(
    entries: DataFrame, basis: DataFrame, n_axes: int
) -> DataFrame:
    """Materialise the basis and its covariance products, concatenated as ``both``."""
    points, centroid = _project_onto_axes(entries, basis, n_axes)
    centred = zip_with("point", lit(centroid), lambda value, mean: value - mean)
    products = (
        entries.join(points.withColumn("point", centred).hint("merge"), "compound_id")
        .groupBy("idx")
        .agg(_weighted_vector_sum("x", "point", n_axes).alias("images"))
    )
    joined = basis.join(products, "idx")
    return materialise(
        joined.selectExpr("idx", "shift", "concat(axes, images) AS both")
    )


def _principal_axes(
    entries: DataFrame, key_stats: DataFrame, n_components: int, n_axes: int
) -> DataFrame:
    """Compute each key's loadings on the leading principal components, as ``axes``."""
    initial_basis_sql = f"""transform(sequence(0, {n_axes - 1}),
        n -> if(idx % {n_axes} = n, xxhash64(idx) / pow(2, 63), 0D)) AS axes"""
    state = _with_covariance_products(
        entries, key_stats.selectExpr("idx", "shift", initial_basis_sql), n_axes
    )
    while True:
        # Rayleigh-Ritz step: approximate the eigenvectors within the current subspace.
        gram = _gram_matrix(state.select("both"), 2 * n_axes)
        whitening = np.linalg.inv(np.linalg.cholesky(gram[:n_axes, :n_axes]))
        eigenvalues, eigenvectors = np.linalg.eigh(
            whitening @ gram[:n_axes, n_axes:] @ whitening.T
        )
        eigenvalues = eigenvalues[::-1]
        ritz_coeffs = whitening.T @ eigenvectors[:, ::-1]

        def combine_vectors(
            basis_coeffs: np.ndarray, product_coeffs: np.ndarray, n_vectors: int
        ) -> DataFrame:
            axes = _multiply_by_matrix(
                col("both"), np.vstack([basis_coeffs, product_coeffs])[:, :n_vectors]
            )
            return state.select("idx", "shift", axes.alias("axes"))

        residuals = combine_vectors(
            -ritz_coeffs * eigenvalues, ritz_coeffs, n_components
        )
        (squared_error,) = (
            residuals.selectExpr("explode(axes)").selectExpr("sum(col * col)").first()
        )
        if not squared_error > (TOLERANCE * eigenvalues[0]) ** 2:
            return materialise(
                combine_vectors(ritz_coeffs, 0 * ritz_coeffs, n_components)
            )
        # Add a small ridge term so that zero-variance axes don't collapse to zero.
        ridge = 1e-6 * eigenvalues[0]
        scaled_coeffs = ritz_coeffs / (eigenvalues + ridge)
        previous_state = state
        next_basis = combine_vectors(ridge * scaled_coeffs, scaled_coeffs, n_axes)
        state = _with_covariance_products(entries, next_basis, n_axes)
        discard(previous_state)


def principal_components(
    table: DataFrame,
    vocabulary: DataFrame,
    feature: str,
    model_path: str,
    n_components: int = 2,
) -> DataFrame:
    """Compute each compound's ``pc1``, ``pc2``, ... from the feature's kept keys.

    Keys are standardised first, and each component's sign is chosen so that its
    loadings have a positive sum. The coordinates are null if there are fewer keys than
    components. Each key's mean, standard deviation and loadings are saved as a table
    at ``model_path``.
    """
    pc_names = [f"pc{i + 1}" for i in range(n_components)]
    kept_keys = (
        vocabulary.filter(col("feature") == feature)
        .select("feature_key", "idx")
        .dropna()
    )
    indexed_entries = cleaning.explode_features(table, [feature]).join(
        with_join_hint(kept_keys), "feature_key"
    )
    entries, key_stats, width = _standardise(indexed_entries, table.count())
    if width < n_components:
        return table.selectExpr(
            "compound_id", *[f"double(NULL) {name}" for name in pc_names]
        )

    n_axes = min(width, n_components + OVERSAMPLING_AXES)
    axes = _principal_axes(entries, key_stats, n_components, n_axes)
    (loading_sums,) = axes.select(
        _weighted_vector_sum("1", "axes", n_components)
    ).first()
    signs = [-1.0 if total < 0 else 1.0 for total in loading_sums]
    loadings = [
        (col("axes")[i] * signs[i]).alias(name) for i, name in enumerate(pc_names)
    ]
    model = kept_keys.join(key_stats, "idx").join(axes, "idx")
    save_table(
        model.select("idx", "feature_key", "mean", "deviation", *loadings), model_path
    )

    points, centroid = _project_onto_axes(entries, axes, n_components)
    coordinates = [
        ((coalesce(col("point")[i], lit(0.0)) - centroid[i]) * signs[i]).alias(name)
        for i, name in enumerate(pc_names)
    ]
    projected = table.select("compound_id").join(points, "compound_id", "left")
    return projected.select("compound_id", *coordinates)
