"""Computing distances between sparse vectors must not require a matrix product over all columns."""

import numpy as np

from newsloom.functions import matrices


def test_sparse_columns_skip_matmul_but_contribute_to_distances(monkeypatch):
    rng = np.random.default_rng(0)
    matmul_widths = []
    original_matmul = np.matmul
    queries, references = rng.random((2, 300, 1000)) * (
        rng.random((2, 300, 1000)) < 2 / np.arange(3, 1003)
    )
    queries[0] = references[1] = 0
    distances = np.array(
        [np.linalg.norm(query - references, axis=1) for query in queries]
    )

    def matmul_spy(left, right, out):
        matmul_widths.append(left.shape[1])
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    monkeypatch.setattr(matrices, "_DISTANCE_VALUES", 1)
    lower_bounds = np.vstack(
        [
            chunk.copy()
            for _, chunk in matrices.iter_distance_lower_bounds(queries, references)
        ]
    )
    np.testing.assert_allclose(lower_bounds, distances**2, atol=1e-10)
    radii = np.sort(distances)[:, 4]
    is_candidate = np.zeros(distances.shape, bool)
    for rows, mask in matrices.iter_candidate_masks(queries, references, radii):
        is_candidate[rows] = mask
    assert (
        is_candidate[distances <= radii[:, None]].all() and is_candidate.sum() < 6 * 300
    )
    assert max(matmul_widths) < 100
