"""Naive single-machine reference implementations used to verify the library's results."""

import hashlib
from fractions import Fraction

import numpy as np
import pandas as pd

from fitloom.plans.flowers import data as flower_data
from fitloom.plans.houses import data as house_data
from tests.support import load_arrow_table

MEASUREMENTS = list(flower_data.MEASUREMENTS)
FLOWER_FEATURES = list(flower_data.FEATURES)
HOUSE_FEATURES = list(house_data.FEATURES)


def digest(key, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def with_test_flag(df: pd.DataFrame, key: str) -> pd.DataFrame:
    test_keys = sorted(df[key], key=digest)[: (3 * len(df) + 9) // 10]
    return df.assign(test=df[key].isin(test_keys))


def with_petal_features(flowers: pd.DataFrame) -> pd.DataFrame:
    length = flowers.petal_length
    width = flowers.petal_width
    return flowers.assign(petal_area=length * width, petal_ratio=length / width)


def drop_incomplete_rows(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return df[np.isfinite(df[columns]).all(axis=1)]


def load_valid_flowers(data_dir: str, standardised: bool = True) -> pd.DataFrame:
    flowers = drop_incomplete_rows(
        with_petal_features(load_arrow_table(data_dir, "flowers").to_pandas()),
        FLOWER_FEATURES,
    )
    flowers = with_test_flag(flowers[flowers.target.isin([0, 1, 2])], "flower_id")
    if standardised:
        values = flowers[FLOWER_FEATURES]
        flowers[FLOWER_FEATURES] = (values - values.mean()) / values.std(ddof=0)
    return flowers.astype({"target": int})


def load_valid_houses(data_dir: str) -> pd.DataFrame:
    houses = drop_incomplete_rows(
        load_arrow_table(data_dir, "houses").to_pandas(), [*HOUSE_FEATURES, "price"]
    )
    return with_test_flag(houses, "house_id")


def least_squares(x, y) -> tuple[np.ndarray, float]:
    """Return the minimum-norm least-squares coefficients and the intercept."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return coefficients, float(y.mean() - x.mean(axis=0) @ coefficients)


def exact_least_squares(x, y) -> tuple[np.ndarray, float]:
    """Solve ``least_squares`` with fractions to avoid precision loss on badly scaled columns.

    Ridge regression with a vanishing penalty gives the minimum-norm coefficients.
    """
    data = np.frompyfunc(Fraction, 1, 1)(np.column_stack([x, y]))
    means = data.sum(axis=0) / len(data)
    system = (data - means)[:, :-1].T @ (data - means)
    system[np.diag_indices(len(system))] += Fraction(1, 10**60)
    for i in range(len(system)):
        pivot_row = system[i] / system[i, i]
        system -= np.outer(system[:, i], pivot_row)
        system[i] = pivot_row
    return system[:, -1].astype(float), float(means[-1] - means[:-1] @ system[:, -1])


def predict_linear_prices(
    train: pd.DataFrame, test: pd.DataFrame, features=HOUSE_FEATURES
) -> pd.Series:
    coefficients, intercept = least_squares(train[features], train.price)
    return test[features] @ coefficients + intercept


def compute_regression_metrics(
    actual: pd.Series, predicted: pd.Series
) -> dict[str, float]:
    mse = float(((predicted - actual) ** 2).mean())
    mae = float((predicted - actual).abs().mean())
    return {
        "mae": mae,
        "mse": mse,
        "rmse": mse**0.5,
        "r2": 1 - mse / float(actual.var(ddof=0)),
    }


def evaluate_linear_model(
    train: pd.DataFrame, test: pd.DataFrame, features=HOUSE_FEATURES
) -> dict:
    return compute_regression_metrics(
        test.price, predict_linear_prices(train, test, features)
    )


def nearest_centroid_accuracy(flowers: pd.DataFrame, features=FLOWER_FEATURES) -> float:
    train = flowers[~flowers.test]
    test = flowers[flowers.test]
    centroids = train.groupby("target")[features].mean().to_numpy()
    distances = ((test[features].to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    return float((distances.argmin(axis=1) == test.target).mean())


def load_saved_layers(data_dir: str, model_name: str) -> list[np.ndarray]:
    """Return each layer's weights (inputs x units) and biases as a flat list, in layer order."""
    units = load_arrow_table(data_dir, "saved_units").to_pandas().sort_values("unit")
    layers = units[units.model_name == model_name].groupby("layer")
    return [
        param
        for _, layer in layers
        for param in (np.stack(layer.weights).T, layer.bias.to_numpy())
    ]


def apply_saved_scalers(
    data_dir: str, df: pd.DataFrame, columns: list[str]
) -> np.ndarray:
    scalers = (
        load_arrow_table(data_dir, "saved_scalers")
        .to_pandas()
        .set_index("feature")
        .loc[columns]
    )
    return ((df[columns] - scalers["shift"]) / scalers["spread"]).to_numpy()


def forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, ...]:
    w1, b1, w2, b2, w3, b3 = layers
    hidden1 = np.maximum(x @ w1 + b1, 0)
    hidden2 = np.maximum(hidden1 @ w2 + b2, 0)
    return hidden1, hidden2, hidden2 @ w3 + b3


def loss_metric_gradient(
    layers: list[np.ndarray], x: np.ndarray, y: np.ndarray
) -> tuple:
    hidden1, hidden2, out = forward(layers, x)
    if out.shape[1] == 1:
        error = out - y[:, None]
        loss = (error**2).mean()
        metric = np.abs(error).mean()
        d3 = 2 * error / len(y)
    else:
        probs = np.exp(out) / np.exp(out).sum(axis=1, keepdims=True)
        one_hot = np.eye(3)[y.astype(int)]
        loss = -np.log((probs * one_hot).sum(axis=1)).mean()
        metric = (probs.argmax(axis=1) == y).mean()
        d3 = (probs - one_hot) / len(y)
    d2 = d3 @ layers[4].T * (hidden2 > 0)
    d1 = d2 @ layers[2].T * (hidden1 > 0)
    gradient = [
        x.T @ d1,
        d1.sum(0),
        hidden1.T @ d2,
        d2.sum(0),
        hidden2.T @ d3,
        d3.sum(0),
    ]
    return float(loss), float(metric), gradient


def run_adam(
    layers: list[np.ndarray], batches, learning_rate: float = 0.001
) -> tuple[list, list]:
    """Run one Adam step per batch; return the final layers and the (loss, metric) before each step."""
    m, v, history = [0 * param for param in layers], [0 * param for param in layers], []
    for t, (x, y) in enumerate(batches, start=1):
        loss, metric, gradient = loss_metric_gradient(layers, x, y)
        history.append((loss, metric))
        m = [0.9 * m_i + 0.1 * g for m_i, g in zip(m, gradient)]
        v = [0.999 * v_i + 0.001 * g * g for v_i, g in zip(v, gradient)]
        layers = [
            param
            - learning_rate
            * (m_i / (1 - 0.9**t))
            / (np.sqrt(v_i / (1 - 0.999**t)) + 1e-7)
            for param, m_i, v_i in zip(layers, m, v)
        ]
    return layers, history


def hinge_objective(x, signs, weights, intercept, c: float = 1.0) -> float:
    weights = np.asarray(weights)
    return (
        weights @ weights / 2
        + c * np.maximum(0, 1 - signs * (x @ weights + intercept)).sum()
    )


def fit_svm_smo(x: np.ndarray, signs: np.ndarray, c: float = 1.0) -> tuple:
    """Fit a linear SVM using SMO on the maximal violating pair; return weights and intercept."""
    dual_coef = np.zeros(len(x))
    lower = np.minimum(0, signs * c)
    upper = np.maximum(0, signs * c)
    while True:
        gradient = signs - x @ (dual_coef @ x)
        i_up = np.where(dual_coef < upper - 1e-12, gradient, -np.inf).argmax()
        i_low = np.where(dual_coef > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i_up] - gradient[i_low] < 1e-6:
            return dual_coef @ x, (gradient[i_up] + gradient[i_low]) / 2
        unclipped_step = (gradient[i_up] - gradient[i_low]) / max(
            ((x[i_up] - x[i_low]) ** 2).sum(), 1e-12
        )
        step = min(
            unclipped_step,
            upper[i_up] - dual_coef[i_up],
            dual_coef[i_low] - lower[i_low],
        )
        dual_coef[i_up] += step
        dual_coef[i_low] -= step


def fit_predict_boosted(
    x: np.ndarray, y: np.ndarray, n_trees: int, max_depth: int, learning_rate: float
) -> np.ndarray:
    """Return fitted values of gradient-boosted trees with exact splits and an L2 leaf penalty of 1."""

    def leaf_score(residual: np.ndarray) -> float:
        return residual.sum() ** 2 / (len(residual) + 1)

    def fit_predict_tree(
        rows: np.ndarray, residual: np.ndarray, remaining_depth: int
    ) -> np.ndarray:
        splits = [
            values <= threshold
            for values in rows.T
            for threshold in np.unique(values)[:-1]
            if remaining_depth
        ]
        gains = [
            leaf_score(residual[s]) + leaf_score(residual[~s]) - leaf_score(residual)
            for s in splits
        ]
        fitted = np.full(len(rows), residual.sum() / (len(rows) + 1))
        if gains and max(gains) > 0:
            left_mask = splits[int(np.argmax(gains))]
            for mask in (left_mask, ~left_mask):
                fitted[mask] = fit_predict_tree(
                    rows[mask], residual[mask], remaining_depth - 1
                )
        return fitted

    fitted = np.full(len(y), y.mean())
    for _ in range(n_trees):
        fitted += learning_rate * fit_predict_tree(x, y - fitted, max_depth)
    return fitted
