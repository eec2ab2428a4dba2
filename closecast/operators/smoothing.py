"""Recursively smoothed indicators, which cannot be expressed with a bounded window frame."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, when, zeroifnull

from closecast.functions.indicators import gain, loss, relative_strength_index
from closecast.operators.grouped import Carry, transform_series
from closecast.operators.series import (
    Series,
    previous_non_null,
    running_count,
    running_sum,
)
from closecast.settings import BATCH


@dataclass(frozen=True)
class ExponentialMean:
    """An exponential moving average (EMA) with smoothing factor `weight`, seeded with the first value.

    A missing value produces a missing result and leaves the average unchanged.
    """

    weight: float

    @classmethod
    def of_span(cls, span: int) -> "ExponentialMean":
        """Create an EMA with the same center of mass as a simple moving average over `span` rows."""
        return cls(2 / (span + 1))

    def __call__(self, values: pd.Series) -> np.ndarray:
        ema = values.ewm(alpha=self.weight, adjust=False, ignore_na=True).mean()
        return np.where(np.isnan(values.to_numpy()), np.nan, ema.to_numpy())

    @property
    def carry(self) -> Carry:
        """The state carried between blocks: the latest EMA, which summarizes all preceding values."""
        return Carry(self._summarize, self._extend)

    def _summarize(self, values: pd.Series) -> Sequence[float]:
        non_null = values.dropna()
        return (
            [len(non_null), non_null.iloc[0], self(non_null)[-1]]
            if len(non_null)
            else []
        )

    def _extend(
        self, state: Sequence[float], summary: Sequence[float]
    ) -> Sequence[float]:
        """Correct a block's final EMA for the carried-in state, using the fact that an EMA is linear in its seed."""
        if not summary:
            return state
        count, first_value, last_ema = summary
        return [
            (
                last_ema + (1 - self.weight) ** count * (state[0] - first_value)
                if state
                else last_ema
            )
        ]


def with_wilder_rsi(series: Series, period: int = BATCH.rsi_window) -> Series:
    """Add `avg_gain`, `avg_loss` and `rsi_smoothed`, skipping rows with a null close.

    The averages are seeded with the simple mean of the first `period` price changes, then updated with each new
    gain and loss using a smoothing factor of `1 / period`.
    """
    close = col("close")
    delta = col("_delta")
    change_count = col("_change_no")
    components = {"gain": gain(delta), "loss": loss(delta)}
    with_totals = (
        series.accumulate(_previous=previous_non_null(close))
        .with_columns(_delta=close - col("_previous"))
        .accumulate(
            _change_no=running_count(delta.isNotNull()),
            **{
                f"_{name}": running_sum(zeroifnull(value))
                for name, value in components.items()
            },
        )
    )
    is_seed_row = delta.isNotNull() & (change_count == period)
    seeded = with_totals.with_columns(
        **{
            f"_{name}": when(is_seed_row, col(f"_{name}") / period).when(
                change_count > period, value
            )
            for name, value in components.items()
        }
    ).drop("_previous", "_delta", "_change_no")
    ema = ExponentialMean(1 / period)
    smoothed = transform_series(
        seeded, ema, {f"avg_{name}": f"_{name}" for name in components}, ema.carry
    )
    rsi = relative_strength_index(col("avg_gain"), col("avg_loss"))
    return smoothed.with_columns(rsi_smoothed=rsi).drop("_gain", "_loss")
