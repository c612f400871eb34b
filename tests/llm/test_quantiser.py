from __future__ import annotations

import numpy as np
import pytest

from frostline.llm.quantiser import ProductQuantiser
from frostline.llm.vectors import normalize_rows


@pytest.mark.parametrize("dimensions", [1, 7, 64, 768])
def test_single_pass_lookup_tables_match_distances_to_reconstructed_vectors(
    dimensions, monkeypatch
):
    unit_vectors = normalize_rows(
        np.random.default_rng(0).normal(size=(400, dimensions))
    )
    quantiser = ProductQuantiser.fit(unit_vectors, 4)
    codes, _ = quantiser.encode(unit_vectors[:30], np.full(30, 2))
    reconstructed = quantiser.centroids[2] + np.hstack(
        [codebook[indices] for codebook, indices in zip(quantiser.codebooks, codes.T)]
    )
    # Ensure the generic squared_distances is not used: it would make three passes over each lookup table.
    monkeypatch.delattr("frostline.llm.quantiser.squared_distances")
    expected = ((reconstructed[:, None] - unit_vectors[:100]) ** 2).sum(axis=2)
    assert quantiser.table_distances(unit_vectors[:100], 2, codes) == pytest.approx(
        expected, abs=1e-5
    )
