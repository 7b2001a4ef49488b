"""Filter low-quality text using rules whose cutoffs carry a statistical guarantee.

A cutoff that suits one language can reject much of another, so cutoffs are calibrated per stratum
on labelled documents using learn-then-test (Angelopoulos et al., 2021). The candidates are fixed in
advance, so all labelled documents serve as a holdout set. An exact binomial test certifies those
with a low enough false rejection rate, and the certified cutoff with the fewest errors is used.

The guarantee: if the labelled documents are a random sample of their stratum, then with the given
confidence, in all strata simultaneously, the rules combined reject at most the given fraction of
the good documents that pass the base rules.

This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.llm.spans import bind
from tillframe.operators.joins import attach
from tillframe.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityRule:
    """Reject a text if ``count / per`` is above the cutoff, or below it when ``above`` is false."""

    name: str
    count: str
    per: str
    cutoffs: tuple[float, ...]
    above: bool = True

    def rejects(self, cutoff: Column) -> Column:
        """Return whether a row's signals violate the rule. A null cutoff never rejects."""
        ratio = F.try_divide(self.count, self.per)
        return F.coalesce(
            ratio > cutoff if self.above else ratio < cutoff, F.lit(False)
        )


# Each rule's candidate cutoffs are ordered from lenient to strict.
RULES = (
    QualityRule(
        "symbols", "n_symbols", "n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02)
    ),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)
    ),
    QualityRule("repetition", "n_repeat_words", "n_words", (0.45, 0.4, 0.3, 0.2, 0.1)),
    QualityRule(
        "long_words",
        "word_chars",
        "n_words",
        (40.0, 20.0, 14.0, 10.0, 8.0, 7.0, 6.5, 6.0),
    ),
    QualityRule(
        "short_words",
        "word_chars",
        "n_words",
        (1.5, 2.0, 2.5, 3.0, 3.5, 4.0),
        above=False,
    ),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signal columns and ``base_failed``, which flags short or repetitive texts.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_lines`` the non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated trigram.
    A null text gets zero for every count and therefore fails.
    """

    def compute_signals(
        text: Column, words: Column, lines: Column
    ) -> dict[str, Column]:
        return {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind(_trigrams(words), _count_repeated_words),
        }

    def build_signal_struct(words: Column, lines: Column) -> Column:
        counts = compute_signals(text, words, lines)
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    # Use a Spark generator so the text is split only once, however the columns are used downstream.
    signals = F.inline(F.zip_with(F.array(words), F.array(lines), build_signal_struct))
    signals_df = docs.drop(*compute_signals(text, words, lines)).select("*", signals)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return signals_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _trigrams(words: Column) -> Column:
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(
        first_words, lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2])
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def count_covered_words(sorted_grams: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["gram"].isin(
                F.get(sorted_grams, i - 1)["gram"], F.get(sorted_grams, i + 1)["gram"]
            )

        starts = F.filter(sorted_grams, is_repeated)["at"]
        positions = F.flatten(
            F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
        )
        return F.size(F.array_distinct(positions))

    indexed = F.transform(
        trigrams, lambda gram, pos: F.struct(gram.alias("gram"), pos.alias("at"))
    )
    all_distinct = F.size(F.array_distinct(trigrams)) == F.size(trigrams)
    return F.when(all_distinct, 0).otherwise(
        bind(F.sort_array(indexed), count_covered_words)
    )


def select_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the best certified ``cutoff`` and its test statistics per ``stratum`` and ``rule``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, a
    document with both labels is good, and duplicate rows count once. Null is its own stratum. A rule
    is omitted if it has no net benefit or the stratum has too few labels to certify any cutoff.

    The significance level is split equally across strata (Bonferroni correction). Within a stratum,
    that level and the false rejection budget are split across rules by how many bad documents they
    reject, which is independent of the good documents under test. A rule's own cutoffs need no
    correction: they are nested, so fixed-sequence testing applies.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    cutoff_stats = checkpoint(_evaluate_cutoffs(signals, labels, strata, rules))
    n_strata = max(cutoff_stats.select("stratum").distinct().count(), 1)

    total_bad_rejected = F.sum("bad_rejected")
    rule_weight = total_bad_rejected.over(Window.partitionBy("stratum", "rule"))
    rule_weight /= total_bad_rejected.over(Window.partitionBy("stratum"))
    tested = (
        cutoff_stats.filter(F.col("bad_rejected") > 0)
        .withColumn("allowed_rate", rule_weight * max_false_rejection)
        .withColumn("test_level", rule_weight * (1 - confidence) / n_strata)
        .withColumn(
            "p_value",
            binomial_cdf(*map(F.col, ("good_rejected", "good", "allowed_rate"))),
        )
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    eligible = tested.filter((F.col("p_value") <= F.col("test_level")) & (gain > 0))
    gain_window = Window.partitionBy("stratum", "rule").orderBy(gain.desc(), "step")
    ranked = eligible.withColumn("place", F.row_number().over(gain_window))
    return ranked.filter(F.col("place") == 1).drop("place", "step")


def _evaluate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    strata: Sequence[str],
    rules: Sequence[QualityRule],
) -> DataFrame:
    """Count the labelled documents that each candidate cutoff would reject in each stratum."""
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good")).dropna()
    )
    signal_cols = sorted({name for rule in rules for name in (rule.count, rule.per)})
    passing = signals.filter(~F.col("base_failed"))
    holdout = passing.select("doc_id", F.struct(*strata).alias("stratum"), *signal_cols)
    holdout = holdout.join(doc_labels, "doc_id").distinct()

    def evaluate_rule(rule: QualityRule) -> Column:
        def evaluate_cutoff(cutoff: Column, step: Column) -> Column:
            name = F.lit(rule.name).alias("rule")
            is_rejected = rule.rejects(cutoff).alias("rejected")
            return F.struct(
                name, step.alias("step"), cutoff.alias("cutoff"), is_rejected
            )

        return F.transform(
            F.lit([float(cutoff) for cutoff in rule.cutoffs]), evaluate_cutoff
        )

    is_good = F.col("is_good")
    is_rejected = F.col("rejected")
    outcomes = holdout.select(
        "stratum", is_good, F.inline(F.concat(*map(evaluate_rule, rules)))
    )
    return outcomes.groupBy("stratum", "rule", "step", "cutoff").agg(
        F.count_if(is_good).alias("good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good & is_rejected).alias("bad_rejected"),
    )


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the exact probability of at most ``successes``. Terms stay in log space until summed."""

    def add_term(acc: Column, k: Column) -> Column:
        ratio = (trials - k) / (k + 1) * rate / (1 - rate)
        total = acc["total"] + F.exp(acc["log_term"])
        return F.struct(
            total.alias("total"), (acc["log_term"] + F.log(ratio)).alias("log_term")
        )

    initial = F.struct(
        F.lit(0.0).alias("total"), (trials * F.log1p(-rate)).alias("log_term")
    )
    return F.aggregate(F.sequence(F.lit(0), successes), initial, add_term)["total"]


def apply_cutoffs(
    signals: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, which is true if a row passes ``rules`` and the base rules.

    A value exactly at a cutoff passes. In a stratum without cutoffs only the base rules apply.
    """
    cutoff_maps = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_limits")
    )
    # Pack each row into a struct to avoid column name collisions in the join.
    packed = signals.select(
        F.struct("*").alias("row"), F.struct(*strata).alias("_stratum")
    )
    joined = attach(packed, checkpoint(cutoff_maps), "_stratum", ["row.doc_id"], "left")
    signal_cols = sorted(
        {f"row.{name}" for rule in rules for name in (rule.count, rule.per)}
    )
    violations = [
        F.when(rule.rejects(F.col("_limits")[rule.name]), rule.name) for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*violations))
    result_row = F.col("row").withField("failed_rules", failed_rules)
    result_row = result_row.withField(
        "kept", ~F.col("row.base_failed") & (F.size(failed_rules) == 0)
    )
    return (
        joined.select("row", "_limits", *signal_cols)
        .select(result_row.alias("row"))
        .select("row.*")
    )
