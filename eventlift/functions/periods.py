"""Period labels of a study, computed from the date alone.

The label depends only on the date, so it is an expression evaluated in place
rather than a join to a calendar table: no shuffle, and filters on the date
bounds still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlift.study import Study


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_order(date: Column | str, study: Study) -> Column:
    """1 before the first event, k + 1 from the k-th event on; NULL for a NULL date."""
    d = _col(date)
    expr = None
    for k, (event_date, _) in enumerate(study.events, start=1):
        cond = d < F.lit(event_date)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.when(d.isNotNull(), F.lit(len(study.events) + 1))


def period_name(date: Column | str, study: Study) -> Column:
    d = _col(date)
    names = study.period_names
    expr = None
    for k, (event_date, _) in enumerate(study.events):
        cond = d < F.lit(event_date)
        expr = F.when(cond, F.lit(names[k])) if expr is None else expr.when(cond, F.lit(names[k]))
    return expr.when(d.isNotNull(), F.lit(names[-1]))


def name_of_order(order: Column | str, study: Study) -> Column:
    """Period name for a period number."""
    o = _col(order)
    expr = None
    for k, name in enumerate(study.period_names, start=1):
        expr = F.when(o == k, F.lit(name)) if expr is None else expr.when(o == k, F.lit(name))
    return expr
