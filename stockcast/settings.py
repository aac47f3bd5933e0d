"""Default settings shared by the operators.

Every operator takes these as keyword arguments, so a caller can override
them per run; the values here are the defaults of the planning method.
"""

# Forecast horizon for future projections and the hold-out length, in days.
FUTURE_HORIZON_DAYS = 30
HOLDOUT_DAYS = 90
SEED = 42

# Seasonal ARIMA orders (p, d, q)(P, D, Q) and the weekly period.
SARIMA_ORDER = (1, 1, 1)
SARIMA_SEASONAL_ORDER = (1, 1, 1, 7)

# Boosted trees of the model that all products share.
POOLED_TREES = 40

# Days at the end of train that choose the blend weights of a backtest.
BLEND_VALIDATION_DAYS = 60

# Days in each window of past demand.
SEQUENCE_LENGTH = 30

# Inventory: holding cost per unit-year, cost per order, lead time, service level.
HOLDING_COST = 2.50
ORDERING_COST = 50.00
LEAD_TIME_DAYS = 7
SERVICE_LEVEL = 0.95
# Standard normal quantile of the 0.95 service level.
Z_95 = 1.644853627

# Shipping cost per unit and kilometre.
SHIPPING_COST_PER_UNIT_KM = 0.05

# Model names in training order; this order breaks leaderboard ties.
MODEL_ORDER = ("sarima", "additive", "gbt", "lstm", "blend")

# The 24 model input columns, in order.
FEATURE_COLUMNS = (
    "price", "promotion", "day_of_week", "month", "is_weekend",
    "year", "quarter", "day_of_month", "week_of_year",
    "is_month_start", "is_month_end", "is_holiday",
    "lag_1", "lag_3", "lag_7", "lag_14", "lag_30",
    "rolling_mean_7", "rolling_std_7",
    "rolling_mean_14", "rolling_std_14",
    "rolling_mean_30", "rolling_std_30",
    "expanding_mean",
)
LAGS = (1, 3, 7, 14, 30)
ROLLING_WINDOWS = (7, 14, 30)

# Seasonal projection factors: month of year (January first),
# weekday (Monday first), weekend multiplier and daily trend.
MONTH_FACTORS = (0.7, 0.75, 0.85, 0.9, 0.95, 1.0, 1.0, 0.95, 1.05, 1.1, 1.3, 1.5)
WEEKDAY_FACTORS = (0.95, 0.9, 0.88, 0.92, 1.05, 1.15, 1.1)
WEEKEND_MULTIPLIER = 1.25
DAILY_TREND = 0.0001
TREND_ORIGIN = "2009-01-01"

# ABC class limits on the cumulative value share, in percent.
ABC_A_LIMIT = 80.0
ABC_B_LIMIT = 95.0

# Route priority weights of the demand level, volatility and peak ranks,
# and the score limits of the Critical and High labels.
ROUTE_WEIGHTS = (40.0, 30.0, 30.0)
ROUTE_CRITICAL = 80.0
ROUTE_HIGH = 50.0

# A shipment is High priority when the accumulated demand exceeds this
# multiple of the threshold.
HIGH_PRIORITY_FACTOR = 1.5

# How long after its invoice a till's line may arrive to be counted by the watermarked stream.
TILL_DELAY_DAYS = 7

# Weights of the newest day in the smoothed size and chance of sparse sales.
SIZE_WEIGHT = 0.1
CHANCE_WEIGHT = 0.05
