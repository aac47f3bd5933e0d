"""Forecasters fitted per series on Spark.

Spark distributes the series; inside each group a small NumPy kernel fits
one series.  Groups are hash-partitioned by product before the fit, so
every task holds whole series and no series is split or merged with
another's data.  Fitted models are rows of a models table
(``schemas.MODELS``), scored later by joining or co-grouping them with the
rows to predict.
"""
