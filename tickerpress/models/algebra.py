"""Covariance-based regression solvers. Their cost depends on the number of features, not the number of rows."""

import numpy as np

# Fraction of unexplained variance below which a feature is considered collinear with the active features.
_COLLINEARITY_TOL = 1e-12

# Relative tolerances for tied path events, numerical drift in the inverse, and weights treated as zero.
_TIE_TOL = 1e-9
_DRIFT_TOL = 1e-8
_NEGLIGIBLE_WEIGHT = 1e-4


class _ActiveSet:
    """The active features of a regression, with their correlation matrix rows and the inverse of their submatrix."""

    def __init__(self, gram: np.ndarray):
        self.gram = gram
        self.members = np.empty(0, np.intp)
        self._rows, self._block, self._inverse = (
            np.zeros(gram.shape) for _ in range(3)
        )

    def rows(self) -> np.ndarray:
        return self._rows[: len(self.members)]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve for the active features' weights for each row of ``rhs``, recomputing the inverse if it has drifted."""
        k = len(self.members)
        block = self._block[:k, :k]
        inverse = self._inverse[:k, :k]
        weights = rhs @ inverse
        residual = rhs - weights @ block
        if np.abs(residual).sum() > _DRIFT_TOL * np.abs(rhs).sum():
            inverse[:] = np.linalg.inv(block)
            return np.linalg.solve(block, rhs.T).T
        return weights + residual @ inverse

    def add(self, feature: int) -> bool:
        """Add a feature unless it is collinear with the active set. Return whether it was added."""
        k = len(self.members)
        members = np.append(self.members, feature)
        correlations = self.gram[feature, members]
        border = np.append(-self.solve(correlations[:k]), 1.0)
        residual_variance = correlations @ border
        if residual_variance <= _COLLINEARITY_TOL * (border @ border):
            return False
        self.members, self._rows[k] = members, self.gram[feature]
        self._block[k, : k + 1] = self._block[: k + 1, k] = correlations
        self._inverse[k, : k + 1] = self._inverse[: k + 1, k] = 0.0
        self._inverse[: k + 1, : k + 1] += np.outer(border, border / residual_variance)
        return True

    def remove(self, feature: int) -> None:
        """Remove a feature and move the last active feature into its position."""
        k = len(self.members)
        position = np.argmax(self.members == feature)
        border = self._inverse[position, :k]
        self._inverse[:k, :k] -= np.outer(border, border / border[position])
        self.members = np.where(
            self.members == feature, self.members[-1], self.members
        )[:-1]
        self._rows[position] = self._rows[k - 1]
        for matrix in (self._block, self._inverse):
            matrix[position, :k] = matrix[k - 1, :k]
            matrix[:k, position] = matrix[:k, k - 1]


def solve_least_squares(
    gram: np.ndarray, cross_cov: np.ndarray, max_rank: int
) -> np.ndarray:
    """Return OLS coefficients of standardised features. Features are added in order; redundant ones get NaN."""
    active_set = _ActiveSet(gram)
    coefficients = np.full(len(cross_cov), np.nan)
    for feature in range(len(cross_cov)):
        if len(active_set.members) < max_rank:
            active_set.add(feature)
    coefficients[active_set.members] = active_set.solve(cross_cov[active_set.members])
    return coefficients


def _add_to_active_set(
    active_set: _ActiveSet, feature: int, signs: np.ndarray, magnitudes: np.ndarray
) -> None:
    """Add a feature to the LASSO. If nearly collinear, it replaces the feature whose coefficient reaches zero first."""
    while not active_set.add(feature):
        members = active_set.members
        shrink_rate = (
            signs[feature]
            * signs[members]
            * active_set.solve(active_set.gram[feature, members])
        )
        replaced = members[
            np.argmax(
                np.where(shrink_rate > _NEGLIGIBLE_WEIGHT, shrink_rate, 0)
                / magnitudes[members]
            )
        ]
        active_set.remove(replaced)
        signs[replaced] = 0.0


def solve_lasso_path(
    gram: np.ndarray, cross_cov: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return exact LASSO coefficients of standardised features, one row for each of the descending ``penalties``.

    The solution is linear in the penalty until a feature enters or leaves the active set (Osborne, Presnell and
    Turlach, 2000), so the solver steps from one such breakpoint to the next. Ties go to the lowest feature index.
    """
    active_set = _ActiveSet(gram)
    signs = np.zeros(len(cross_cov))
    path = np.zeros((len(penalties), len(cross_cov)))
    n_solved = 0
    penalty = lambda_max = np.abs(cross_cov).max(initial=0.0)
    for _ in range(100 * (len(cross_cov) + 1)):
        # Coefficients are base - penalty * slope; covariances with the residual are cov_base + penalty * cov_slope.
        active = active_set.members
        base, slope = segment = active_set.solve(
            np.array([cross_cov[active], signs[active]])
        )
        explained_cov, cov_slope = segment @ active_set.rows()
        cov_base = cross_cov - explained_cov

        approach_rate = 1 - np.sign(cov_base) * cov_slope
        can_enter = (signs == 0) & (approach_rate > _TIE_TOL)
        can_leave = signs[active] * slope < -_TIE_TOL
        breakpoints = np.divide(
            np.abs(cov_base),
            approach_rate,
            out=np.zeros(len(cross_cov)),
            where=can_enter,
        )
        breakpoints[active[can_leave]] = base[can_leave] / slope[can_leave]
        penalty = min(penalty, breakpoints.max(initial=0.0))

        n_reached = np.count_nonzero(penalties >= penalty * (1 - _TIE_TOL))
        path[n_solved:n_reached, active] = (
            base - penalties[n_solved:n_reached, None] * slope
        )
        n_solved = n_reached
        if n_solved == len(penalties):
            return np.where(np.abs(path) > _TIE_TOL * lambda_max, path, 0.0)

        feature = np.argmax(breakpoints >= penalty * (1 - _TIE_TOL))
        if signs[feature]:
            active_set.remove(feature)
            signs[feature] = 0.0
        else:
            signs[feature], magnitudes = np.sign(cov_base[feature]), np.full(
                len(cross_cov), _TIE_TOL * lambda_max
            )
            magnitudes[active] += np.abs(base - penalty * slope)
            _add_to_active_set(active_set, feature, signs, magnitudes)
    raise ArithmeticError(
        "The LASSO path does not end; the features are too close to collinear."
    )
