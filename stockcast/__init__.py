"""stockcast: demand forecasting and supply planning as Spark DataFrame jobs.

Raw invoice lines become daily demand series; series become features,
backtested forecasts, accuracy leaderboards, inventory policies and logistics
plans.  Every operator is a ``DataFrame -> DataFrame`` function that handles
all series in one Spark plan, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
