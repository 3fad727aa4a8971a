"""Convergence checks for iterative model fitting."""

import warnings


class ConvergenceWarning(UserWarning):
    """Warning issued when a fit reaches its iteration limit and may be inaccurate."""


def converged(model_name: str, iterations: int, max_iterations: int) -> bool:
    """Return whether the fit stopped before ``max_iterations``, and warn if it did not."""
    if iterations >= max_iterations:
        message = f"{model_name} did not converge in {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return iterations < max_iterations
