"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

The rules tighten together along a fixed ladder of levels. For each stratum, labelled documents
test every level with an exact binomial bound, as in Learn then Test (Angelopoulos et al., 2021).
The ladder doesn't depend on the labels, so all of them serve as the holdout. Everything here is
built-in expressions.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tiercast.llm.frames import (
    pack_record,
    fingerprint,
    split_by_bloom_filter,
    text_or_empty,
    unpack_record,
)
from tiercast.llm.text_signals import compute_text_signals
from tiercast.runtime.workspace import materialize_to_parquet

LEVELS = 32
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# At most so many strata get cutoffs of their own, which bounds the table of cutoffs.
MAX_STRATA = 1000


class QualityRule(NamedTuple):
    """Rejects a text whose ``count / per`` exceeds a cutoff between ``loose`` and ``strict``."""

    name: str
    count: str
    per: str
    loose: float
    strict: float

    def cutoffs(self) -> Column:
        """The cutoff of each level, falling geometrically."""
        ratio = self.strict / self.loose
        return F.lit(
            [self.loose * ratio ** (level / (LEVELS - 1)) for level in range(LEVELS)]
        )

    def first_failed_level(self) -> Column:
        """The loosest level that rejects the text, or ``LEVELS`` if none does."""
        value = F.col(self.count) / F.greatest(self.per, F.lit(1))
        return F.size(F.filter(self.cutoffs(), lambda cutoff: value <= cutoff))


RULES = (
    QualityRule("symbols_per_word", "n_symbols", "n_words", 2.0, 0.05),
    QualityRule("duplicate_line_share", "n_dup_lines", "n_lines", 0.95, 0.3),
    QualityRule("capital_share", "n_capitals", "word_chars", 0.9, 0.2),
    QualityRule("echo_share", "n_echoes", "n_words", 0.9, 0.15),
    QualityRule("mean_word_length", "word_chars", "n_words", 100.0, 10.0),
)


class QualityResult(NamedTuple):
    """Each document's verdict, and each stratum's cutoffs with the evidence for them."""

    documents: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    stratum: str = "lang",
    max_risk: float = 0.05,
    error: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> QualityResult:
    """Judge every row of ``doc_id, text`` with cutoffs certified on ``doc_id, quality`` labels.

    Each row gives the ``carry`` columns, the counts of :func:`text_signals`, ``base_failed`` (under
    ten words, or over a fifth of them repeated), ``failed_rules`` and ``kept``. With probability
    ``1 - error``, in all strata at once, the rules reject at most ``max_risk`` of the good
    documents that pass the base check, if the labelled ones are a random draw of them.

    Strata with too few labels, and the null stratum, are pooled into one, for which the guarantee
    holds as a whole. Where no level can be certified, the rules reject nothing. A null text has no
    words. Labels other than 0 and 1 are ignored, 1 wins among conflicting ones, and copies of a
    text count as one trial. Repeated rows get the same verdict; results replace carried columns of
    the same name.
    """
    if not (0 < max_risk < 1 and 0 < error < 0.5):
        raise ValueError("max_risk must lie in (0, 1) and error in (0, 0.5)")
    keys = documents.select(
        F.struct(*carry).alias("record"),
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        text_or_empty().alias("text"),
    )
    signals = keys.select("*", compute_text_signals(F.col("text")))
    counts = signals.columns[len(keys.columns) :]
    measured = materialize_to_parquet(
        signals.withColumn("text", F.xxhash64("text")), "signals"
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    trials = materialize_to_parquet(
        _count_failures_by_level(measured, labels, rules), "trials"
    )
    cutoffs = materialize_to_parquet(
        _certify_cutoffs(trials, max_risk, error, rules), "cutoffs"
    )

    level = _lookup_stratum_level(cutoffs)
    failed = [F.when(rule.first_failed_level() <= level, rule.name) for rule in rules]
    judged = measured.withColumn("failed_rules", F.concat_ws(",", *failed)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("failed_rules") == "")
    )
    return QualityResult(
        unpack_record(judged, [*counts, "base_failed", "failed_rules", "kept"]), cutoffs
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", **settings: object
) -> DataFrame:
    """The whole rows that :func:`judge_quality` keeps. Texts are measured once and never stored."""
    identity = fingerprint(text_or_empty(), F.col("doc_id"), F.col(stratum)).alias(
        "identity"
    )
    rows = documents.select(
        pack_record(), identity, "doc_id", "text", F.col(stratum).alias("stratum")
    )
    verdicts = evaluate_quality(
        rows, labels, ["identity"], "stratum", **settings
    ).documents
    rejected = verdicts.filter(~F.col("kept")).select("identity")
    suspect, cleared = split_by_bloom_filter(
        rows.select("record", "identity"), rejected, "identity"
    )
    return unpack_record(
        cleared.unionByName(suspect.join(rejected, "identity", "left_anti")), []
    )


def _count_failures_by_level(
    measured: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """How many distinct good and bad texts of each stratum first fail at each level."""
    known = labels.filter(F.col("quality").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    fails_at = F.least(F.lit(LEVELS), *(rule.first_failed_level() for rule in rules))
    candidates = measured.filter(~F.col("base_failed")).select(
        "doc_id", "stratum", "text", fails_at.alias("fails_at")
    )
    texts = (
        candidates.distinct()
        .join(known, "doc_id")
        .groupBy("stratum", "text", "fails_at")
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    return texts.groupBy("stratum", "fails_at").agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )


def _select_certifiable_strata(
    trials: DataFrame, max_risk: float, error: float
) -> list[str]:
    """The best-labelled strata, for as long as each could be certified on its share of error."""
    sizes = (
        trials.dropna(subset="stratum")
        .groupBy("stratum")
        .agg(F.sum("good").alias("good"))
    )
    largest = sizes.orderBy(F.desc("good"), "stratum").limit(MAX_STRATA).collect()
    return [
        row.stratum
        for rank, row in enumerate(largest, start=1)
        if row.good * math.log1p(-max_risk) <= math.log(error / (rank + 1))
    ]


def _certify_cutoffs(
    trials: DataFrame, max_risk: float, error: float, rules: Sequence[QualityRule]
) -> DataFrame:
    """Per stratum, the certified level with the fewest labelled mistakes; -1 rejects nothing.

    The error is divided among the strata (Bonferroni). The levels are nested, so those that pass
    are the start of a fixed sequence of tests, which needs no further correction, and any choice
    among them keeps the guarantee. Ties go to the looser level. The pool has a null stratum.
    """
    separate = _select_certifiable_strata(trials, max_risk, error)
    share = error / (len(separate) + 1)
    is_rejected = F.col("fails_at") <= F.col("level")
    outcomes = (
        trials.withColumn(
            "stratum", F.when(F.col("stratum").isin(separate), F.col("stratum"))
        )
        .withColumn("level", F.explode(F.sequence(F.lit(-1), F.lit(LEVELS - 1))))
        .groupBy("stratum", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias(
                "good_rejected"
            ),
            F.sum(F.when(is_rejected, 0).otherwise(F.col("bad"))).alias("bad_kept"),
        )
    )
    level = F.col("level")
    rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    p_value = F.when(
        rejected < max_risk * n_good, binomial_cdf(rejected, n_good, F.lit(max_risk))
    )
    evidence = F.struct("level", "n_good", "good_rejected", "bad_kept")
    chosen = (
        outcomes.filter((level < 0) | (p_value <= share))
        .groupBy("stratum")
        .agg(
            F.min_by(evidence, F.struct(rejected + F.col("bad_kept"), level)).alias(
                "best"
            )
        )
        .select("stratum", "best.*")
    )
    return chosen.select(
        "*",
        F.when(level < 0, 0.0)
        .otherwise(clopper_pearson_upper_bound(rejected, n_good, share))
        .alias("risk_bound"),
        *(F.get(rule.cutoffs(), level).alias(rule.name) for rule in rules),
    )


def _lookup_stratum_level(cutoffs: DataFrame) -> Column:
    """A lookup in place of a join, which a dominant stratum would skew."""
    levels = dict(cutoffs.select("stratum", "level").collect())
    pooled = F.lit(levels.pop(None, -1))
    if not levels:
        return pooled
    table = F.map_from_arrays(F.lit(list(levels)), F.lit(list(levels.values())))
    return F.coalesce(F.try_element_at(table, "stratum"), pooled)
