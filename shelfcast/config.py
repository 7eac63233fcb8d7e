"""Business rules and model settings shared by all jobs."""

from dataclasses import dataclass

# Planning window lengths, in weeks.
HORIZON_WEEKS = 6
HISTORY_WEEKS = 8
HOLDOUT_WEEKS = 9
AVERAGE_WEEKS = 4
BASELINE_LAG = 4

# Number of best sellers forecast with the random forest; all other SKUs use the moving average.
BEST_SELLER_COUNT = 100

# Model features, in the order the random forest expects.
LAGS = (1, 2, 4, 8)
MEAN_WINDOWS = (4, 8)
FEATURES = (
    "lag_1",
    "lag_2",
    "lag_4",
    "lag_8",
    "roll_mean_4",
    "roll_mean_8",
    "roll_std_8",
    "month",
    "weekofyear",
    "unit_price",
    "cost_price",
)
PROMO_FEATURES = ("promo_count", "promo_days", "max_discount_pct")

# Placeholder labels for missing values and rollup totals.
NO_PROMO = "NO_PROMO"
UNKNOWN = "Unknown"
ALL = "All"

# Recommended inventory actions.
REORDER = "Reorder Now"
MARKDOWN = "Markdown / Clear"
WATCH = "Watch / Volatile"
HEALTHY = "Healthy"

# Strings parsed as null in CSV extracts.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN")


@dataclass(frozen=True)
class RiskPolicy:
    """Parameters for deriving risk scores and recommended actions from stock and demand.

    Attributes:
        target_weeks: Weeks of cover at which the stockout risk reaches 0.
        threshold: Risk scores at or above this value are considered high.
        overstock_saturation: Surplus, as a multiple of the forecast, at which the overstock risk reaches 1.
        no_demand_cover: Weeks of cover reported when demand is zero. This is a sentinel value, not a cap.
    """

    target_weeks: float = 4
    threshold: float = 0.5
    overstock_saturation: float = 2
    no_demand_cover: float = 99


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters for demand forecasting. The defaults are for the best-seller model.

    Attributes:
        trees: Number of trees.
        max_depth: Maximum tree depth.
        min_leaf: Minimum number of training rows per leaf.
        seed: Random seed for bootstrap sampling.
        max_bins: Candidate splits per feature; the default distinguishes all 53 ISO weeks.
        groves: Number of sub-forests trained in parallel.
    """

    trees: int = 120
    max_depth: int = 14
    min_leaf: int = 2
    seed: int = 42
    max_bins: int = 56
    groves: int = 8


DEFAULT_POLICY = RiskPolicy()
BEST_SELLER_FOREST = ForestSettings()
