"""Column names and backtest parameters shared across jobs."""

from dataclasses import dataclass

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
LABEL_COLUMN = "target_next_close"

# How RSI handles a null price change: propagate the null, or treat it as zero.
STRICT = "strict"
ZERO_FILL = "zero_fill"
RSI_VARIANTS = (STRICT, ZERO_FILL)

# User-facing model names and their prediction columns.
LINEAR = "LinearRegression"
FOREST = "RandomForest"
PREDICTION_COLUMNS = {LINEAR: "pred_lr", FOREST: "pred_rf"}


@dataclass(frozen=True)
class Settings:
    """Backtest parameters. The defaults match the batch scorecard."""

    sma_window: int = 20
    rsi_window: int = 14
    rsi_variant: str = STRICT
    min_rows: int = 50
    train_fraction: float = 0.8
    trees: int = 200
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rsi_variant not in RSI_VARIANTS:
            raise ValueError(
                f"rsi_variant must be one of {RSI_VARIANTS}, not {self.rsi_variant!r}"
            )
        if min(self.sma_window, self.rsi_window, self.trees) < 1:
            raise ValueError("sma_window, rsi_window and trees must be at least 1")
        if not 0 < self.train_fraction < 1 or self.min_rows * self.train_fraction < 1:
            raise ValueError(
                "train_fraction and min_rows must leave every ticker training and test rows"
            )

    @property
    def sma_column(self) -> str:
        return f"sma{self.sma_window}"

    @property
    def rsi_column(self) -> str:
        return f"rsi{self.rsi_window}"

    @property
    def features(self) -> tuple[str, ...]:
        """Feature column names, in the order used by slopes and feature arrays."""
        return (*OHLCV_COLUMNS, self.sma_column, self.rsi_column)

    @property
    def lookback(self) -> int:
        """Number of preceding rows needed to compute a row's indicators."""
        return max(self.sma_window - 1, self.rsi_window)


BATCH = Settings()
DRILLDOWN = Settings(min_rows=60, trees=50)
