"""A naive least-squares reference implementation for validating the distributed fits."""

import numpy as np
import pandas as pd


def fit_reference_vectors(
    ratings: pd.DataFrame, key: str, fixed_vectors: dict, reg: float = 0.01
) -> dict:
    fixed_key = "movie_id" if key == "user_id" else "user_id"
    fitted = {}
    for entity_id, rows in ratings[
        ratings[fixed_key].isin(list(fixed_vectors))
    ].groupby(key):
        y = np.array([fixed_vectors[fixed_id] for fixed_id in rows[fixed_key]])
        penalty = reg * len(y) * np.eye(y.shape[1])
        fitted[entity_id] = np.linalg.solve(y.T @ y + penalty, y.T @ rows.rating)
    return fitted


def vectors_by_id(rows: pd.DataFrame) -> dict:
    assert rows.id.is_unique
    return {
        entity_id: np.array(vector, float)
        for entity_id, vector in zip(rows.id, rows.features)
    }


def entries_by_id(rows: pd.DataFrame, key: str = "id") -> dict:
    pivoted = rows.pivot(index=key, columns="pos", values="value")
    return dict(zip(pivoted.index, pivoted.to_numpy()))


def assert_same_vectors(actual: dict, expected: dict, tolerance: float) -> None:
    assert expected and actual.keys() == expected.keys()
    actual_values, expected_values = (
        [vectors[entity_id] for entity_id in expected] for vectors in (actual, expected)
    )
    np.testing.assert_allclose(actual_values, expected_values, rtol=0, atol=tolerance)
