"""Exact binomial tail probabilities and confidence bounds, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTIONS = 30


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Compute the probability of at most ``successes`` in ``trials``, for ``0 < rate < 1``.

    Terms are summed in log space because the first one underflows with thousands of trials.
    """

    def add_term(acc: Column, _: Column) -> Column:
        count = acc["count"] + 1
        log_pmf = acc["term"] + F.log((trials - count + 1) / count * rate / (1 - rate))
        log_cdf = F.greatest(log_pmf, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_pmf - acc["total"]))
        )
        return F.struct(
            count.alias("count"), log_pmf.alias("term"), log_cdf.alias("total")
        )

    log_pmf_zero = trials * F.log1p(-rate)
    initial = F.struct(
        F.lit(0).alias("count"), log_pmf_zero.alias("term"), log_pmf_zero.alias("total")
    )
    steps = F.array_repeat(F.lit(0), successes.cast("int"))
    return F.least(F.exp(F.aggregate(steps, initial, add_term)["total"]), F.lit(1.0))


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Compute the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        is_rejected = binomial_cdf(successes, trials, bound - step) <= alpha
        return F.when(is_rejected, bound - step).otherwise(bound)

    return F.aggregate(
        F.lit([0.5**n for n in range(1, _BISECTIONS + 1)]), F.lit(1.0), tighten_bound
    )
