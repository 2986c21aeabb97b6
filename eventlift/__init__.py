"""eventlift: measure how dated business events changed point-of-sale trade, on Spark.

The library loads and cleans till exports, checks their quality, rolls bills up
to shop-days, compares periods cut by event dates (revenue, volume, basket,
payment mix, volatility, reaction speed, retention of the uplift) and fits a
per-shop counterfactual baseline.  Every operator is a lazy DataFrame
transformation built from Spark's own expressions.
"""

from eventlift.study import DEFAULT_STUDY, Study

__all__ = ["DEFAULT_STUDY", "Study"]
