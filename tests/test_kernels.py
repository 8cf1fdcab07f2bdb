import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests import brute_force
from viewcast.kernels import (
    arima_filter,
    arima_fit,
    arima_orders,
    correlation,
    newton,
    unit_root,
    weekly,
)

TEN_POINTS = np.array([10, 12, 11, 15, 14, 18, 16, 21, 19, 24.0])
COEFFICIENTS = st.floats(-0.95, 0.95)
deterministic_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)


def simulate_arma(
    seed: int, n: int, phi: float, theta: float, mu: float = 0.01
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(0, 0.1, n + 100)
    z = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        z.append(phi * z[-1] + shock + theta * prev_shock)
    return mu + np.array(z[-n:])


def test_hand_computed_values():
    actual = correlation.correlogram([TEN_POINTS], 3)
    assert actual["acf"][0] == approx([1, 86 / 184, 0.5, 0])
    assert actual["pacf"][0] == approx([1, 0.519324, 0.486514, -0.752228], abs=1e-6)
    assert unit_root.dickey_fuller(TEN_POINTS, max_lag=0) == approx(
        (0, 9, -0.641068, 0.861430), abs=1e-6
    )
    model = arima_filter.evaluate([np.diff(np.log(TEN_POINTS))], 0.1, -0.5, -0.3)
    assert (*model["loglik"], *model["sigma2"]) == approx(
        (9.516236, 0.006564), abs=1e-6
    )
    assert 24 * np.exp(model["next_step"]) == approx([24.797954])


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [(-3.43035, 0.01), (-2.86154, 0.05), (-2.56677, 0.1), (-19, 0), (3, 1)],
)
def test_p_values_at_the_asymptotic_critical_values(statistic, expected):
    assert unit_root.p_value(statistic) == approx(expected, abs=2e-4)


def test_known_parameters_are_recovered():
    assert arima_fit.estimate([simulate_arma(0, 4000, 0.6, -0.2)]).ravel() == approx(
        [0.01, 0.6, -0.2], abs=0.05
    )


@deterministic_settings
@given(st.integers(0, 10**6), st.integers(29, 300), COEFFICIENTS, COEFFICIENTS)
def test_fit_reaches_global_maximum(seed, n, phi, theta):
    diffs = simulate_arma(seed, n, phi, theta)
    mu, phi, theta = arima_fit.estimate([diffs]).ravel()
    (loglik,) = arima_filter.evaluate([diffs], mu, phi, theta)["loglik"]
    assert loglik == approx(
        brute_force.dense_loglik(diffs, mu, [phi], [theta])[0], abs=1e-5
    )
    assert loglik > brute_force.fit_arima(diffs)[0] - 0.01


@pytest.mark.parametrize("day", [0, 1, 14, 27, 28])
def test_fit_reaches_global_maximum_for_single_level_shift(day):
    impulses = [magnitude * np.eye(29)[day] for magnitude in np.linspace(0.5, 9, 12)]
    logliks = arima_filter.evaluate(impulses, *arima_fit.estimate(impulses))["loglik"]
    assert all(
        loglik > brute_force.fit_arima(diffs)[0] - 0.01
        for loglik, diffs in zip(logliks, impulses)
    )


def test_fit_reaches_global_maximum_for_steady_traffic_with_missing_last_day():
    counts = np.random.default_rng(0).poisson(400_000, (30, 100))
    batch = [np.diff(np.log1p([*views, 0])) for views in counts]
    logliks = arima_filter.evaluate(batch, *arima_fit.estimate(batch))["loglik"]
    assert all(
        loglik > brute_force.fit_arima(diffs)[0] - 0.01
        for loglik, diffs in zip(logliks, batch)
    )


@pytest.mark.parametrize("seed", range(4))
def test_fit_reaches_boundary_likelihood_for_long_white_noise_series(seed):
    diffs = np.diff(np.random.default_rng(seed).normal(size=4001))
    mu, phi, theta = arima_fit.estimate([diffs])
    boundary_loglik = arima_filter.evaluate([diffs], mu, phi, np.array([-1.0]))[
        "loglik"
    ]
    assert (
        arima_filter.evaluate([diffs], mu, phi, theta)["loglik"]
        > boundary_loglik - 0.002
    )


def test_batched_fits_match_individual_fits():
    batch = [
        simulate_arma(seed, n, 0.3, -0.7)
        for seed, n in enumerate((40, 549, 130, 549, 900))
    ]
    assert np.array_equal(
        arima_fit.estimate(batch),
        np.hstack([arima_fit.estimate([diffs]) for diffs in batch]),
    )
    for fit in (weekly.holt_winters, weekly.seasonal_arima):
        assert fit(batch, 7)["path"] == approx(
            np.vstack([fit([x], 7)["path"] for x in batch])
        )


def test_predictions_resume_from_saved_state():
    diffs = simulate_arma(1, 80, 0.5, -0.9)
    params = (0.01, 0.5, -0.99)
    state = arima_filter.evaluate([diffs[:50]], *params)
    predictions, _ = arima_filter.predict_one_step(
        [diffs[50:]], *params, state["next_step"], state["next_variance"]
    )
    assert predictions[:, 0] == approx(
        brute_force.predict_differences(diffs, *params)[50:]
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(
    "x",
    [
        np.arange(70.0),
        np.tile([0.0, 1], 35),
        np.eye(70)[0],
        np.eye(70)[30],
        np.eye(70)[69],
        np.tile(np.arange(7.0), 10),
    ],
    ids=[
        "ramp",
        "alternating",
        "first day only",
        "one day only",
        "last day only",
        "weekly",
    ],
)
def test_noiseless_series_produce_finite_fits(x):
    estimates = arima_fit.estimate([np.diff(x)])
    assert np.abs(estimates[1:]).max() < 1
    fits = (
        arima_filter.evaluate([np.diff(x)], *estimates),
        arima_orders.fit_all([np.diff(x)]),
        weekly.holt_winters([x], 7),
        weekly.seasonal_arima([x], 7),
    )
    assert all(np.isfinite(values).all() for fit in fits for values in fit.values())


def test_partial_autocorrelation_resumes_after_a_singular_order():
    rho = np.array([1, 1, 0.5, 0.2])
    lag3_pacf = np.linalg.solve(brute_force.toeplitz(rho[:3]), rho[1:])[-1]
    assert correlation.partial_autocorrelations(rho[None])[0] == approx(
        [1, 1, np.nan, lag3_pacf], nan_ok=True
    )


def test_newton_finds_minimum_for_each_series():
    centres = np.array([0.5, -1.0, 1.5])

    def rosenbrock(points, series):
        return (points[0] - centres[series]) ** 2 + 10 * (
            points[1] - points[0] ** 2
        ) ** 2

    actual = newton.minimise(
        rosenbrock, newton.build_candidate_grid(3, [0.0], [0.0, 1.0]), tolerance=1e-12
    )
    assert actual == approx(np.array([centres, centres**2]), abs=1e-3)


@pytest.mark.parametrize("n", [29, 64, 400])
def test_second_order_likelihoods_and_forecasts_match_dense_reference(n):
    diffs = simulate_arma(3, n, 0.5, -0.8)
    bound = np.pi / 2
    corner_cases = [
        (0.3, -0.2, first, second)
        for first in (-bound, 0, 1.5, bound)
        for second in (-bound, 0, 1.5, bound)
    ]
    angles = (
        np.vstack([np.random.default_rng(0).uniform(-1.5, 1.5, (8, 4)), corner_cases])
        .T[:, :, None]
        .repeat(2, axis=2)
    )
    actual = np.array(arima_orders._PrefixSample([diffs], 2).likelihood(angles))
    coefficients = arima_orders._angles_to_coefficients(angles)
    for model, prefix in np.ndindex(angles.shape[1:]):
        (loglik, mu, forecast), history = (
            actual[:, model, prefix],
            diffs[: n - 1 + prefix],
        )
        ar, ma = np.reshape(np.array(coefficients)[:, model, prefix], (2, 2)).tolist()
        covariance = brute_force.arma_covariance(len(history) + 1, ar, ma)
        assert loglik == approx(
            brute_force.dense_loglik(history, mu, ar, ma)[0], abs=1e-5
        )
        assert forecast == approx(
            mu
            + covariance[-1, :-1] @ np.linalg.solve(covariance[:-1, :-1], history - mu),
            rel=1e-5,
        )


def test_batched_refits_share_likelihood_evaluations(monkeypatch):
    original_likelihood = arima_orders._likelihood
    call_batch_sizes = []
    monkeypatch.setattr(
        arima_orders,
        "_likelihood",
        lambda *args: call_batch_sizes.append(len(batch)) or original_likelihood(*args),
    )
    for batch in (
        [simulate_arma(0, 200, 0.5, -0.8)] * batch_size for batch_size in (1, 12)
    ):
        arima_orders.fit_prefixes(batch, (2, 2), arima_fit.estimate_prefixes(batch, 11))
    assert call_batch_sizes.count(12) < 1.2 * call_batch_sizes.count(1)
