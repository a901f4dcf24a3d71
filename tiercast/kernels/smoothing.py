"""The exponential smoothing recursion, vectorised over series and parameter sets.

Time is the first axis of every array and series the last, so each day takes a few vector
operations regardless of the number of models. The equations follow Hyndman, Koehler, Snyder and
Grose (2002).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

Weight = np.ndarray | float


@dataclass(frozen=True)
class Smoother:
    """States and smoothing parameters for a block of models; unused components are None."""

    level: np.ndarray
    alpha: Weight
    trend: np.ndarray | None = None
    beta: Weight | None = None
    phi: Weight | None = None
    season: np.ndarray | None = None
    gamma: Weight | None = None
    multiplicative_season: bool = False

    def advance(
        self, num_days: int, error_fn: Callable[[int, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, "Smoother"]:
        """Run the recursion for ``num_days`` days, taking errors from ``error_fn(day, forecast)``.

        Returns the one-step forecasts and the updated models, with seasonal states rotated to
        start at the next day.
        """
        level = self.level.copy()
        trend = (
            None
            if self.trend is None
            else np.broadcast_to(self.trend, level.shape).copy()
        )
        season = self.season
        if season is not None:
            season = np.broadcast_to(season, (len(season), *level.shape)).copy()
        forecasts = np.empty((num_days, *level.shape))
        for day, forecast in enumerate(forecasts):
            if trend is not None:
                if self.phi is not None:
                    trend *= self.phi
                level += trend
            if season is None:
                forecast[...] = level
                error = error_fn(day, forecast)
            elif self.multiplicative_season:
                seasonal_factor = season[day % len(season)]
                error = error_fn(day, np.multiply(level, seasonal_factor, out=forecast))
                seasonal_update = self.gamma * error / level
                error = error / seasonal_factor
                seasonal_factor += seasonal_update
            else:
                seasonal_effect = season[day % len(season)]
                error = error_fn(day, np.add(level, seasonal_effect, out=forecast))
                seasonal_effect += self.gamma * error
            level += self.alpha * error
            if trend is not None:
                trend += self.beta * error
        if season is not None:
            season = np.roll(season, -num_days, axis=0)
        return forecasts, replace(self, level=level, trend=trend, season=season)

    def observe(self, y: np.ndarray) -> tuple[np.ndarray, "Smoother"]:
        """Run :meth:`advance` with errors computed from the observations ``y``."""
        return self.advance(len(y), lambda day, forecast: y[day] - forecast)
