"""Quality rules, with results stored in a ledger as one failure bitmask per document.

Scanning the text is the expensive step, so it happens once: every rule is evaluated, and each document's metrics
and failure bits are stored. A policy is then just a mask over those bits. Applying another policy or measuring a
rule's impact reads only one or two ledger columns and no text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.batches import annotate
from trovemart.llm.measures import MEASURE_SCHEMA, measure
from trovemart.sources.scratch import new_folder

# The failure predicate of each rule. A rule's position determines its bit, so new rules must be appended.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_duplicate_lines": "2 * n_dup_lines > n_lines",
    "stuttering": "10 * n_stutters > 3 * n_words",
    "one_word_dominates": "2 * top_word_count > n_words",
    "shouting": "2 * n_capitals > n_letters",
    "few_letters": "10 * n_letters < 4 * word_chars",
    "odd_word_lengths": "word_chars < 2 * n_words OR word_chars - n_wide_chars > 20 * n_words",
    "control_characters": "100 * n_controls > word_chars",
    "short": "n_words < 50",
    "many_duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "many_exclamations": "5 * n_exclamations > n_words",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules. A document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The failure bits that reject a document."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))


BASE_POLICY = Policy("1-base", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy("2-standard", tuple(RULES)[:10])
STRICT_POLICY = Policy("3-strict", tuple(RULES)[:14])
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
}


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add all metrics and ``failure_bits``. A null or empty text has all-zero metrics and fails ``too_few_words``."""
    bitmask_sql = " | ".join(
        f"if({predicate}, {RULE_BITS[rule]}L, 0L)" for rule, predicate in RULES.items()
    )
    return annotate(docs, measure, MEASURE_SCHEMA).withColumn(
        "failure_bits", F.expr(bitmask_sql)
    )


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failure_bits`` to Parquet and return the stored table.

    ``path`` must not exist yet. It defaults to a scratch directory for this run.
    """
    path = path or new_folder(docs.sparkSession, "ledger")
    evaluate_rules(docs.select("doc_id", "text")).drop("text").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, the ``policy`` version, and ``reasons``, a comma-separated list of the policy's failed rules."""
    reasons = (
        F.expr(f"if(failure_bits & {RULE_BITS[rule]} = 0, NULL, '{rule}')")
        for rule in policy.rules
    )
    is_kept = F.expr(f"failure_bits & {policy.mask} = 0")
    return ledger.withColumns(
        {
            "kept": is_kept,
            "policy": F.lit(policy.version),
            "reasons": F.concat_ws(",", *reasons),
        }
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Runs in a single pass with no shuffle."""
    evaluated = apply_policy(
        evaluate_rules(docs.select(F.struct("*").alias("row"), "text")), policy
    )
    return evaluated.filter("kept").select("row.*")


def compute_rule_ablation(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report for each ``rule`` whether it is ``in_policy``, how many documents fail it, and the impact of toggling it.

    ``docs_at_stake`` and ``words_at_stake`` count what would be recovered by removing a rule from the policy, or
    dropped by adding one to it. An empty ledger produces no rows.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    stack_args = ", ".join(f"'{rule}', {bit}L" for rule, bit in RULE_BITS.items())
    fails_rule = "failure_bits & bit != 0"
    is_sole_failure = f"{fails_rule} AND failure_bits & {policy.mask} & ~bit = 0"
    return (
        bitmask_counts.selectExpr(
            "*", f"stack({len(RULE_BITS)}, {stack_args}) AS (rule, bit)"
        )
        .groupBy("rule", F.expr(f"bit & {policy.mask} != 0").alias("in_policy"))
        .agg(
            F.expr(f"sum(if({fails_rule}, docs, 0)) AS docs_failed"),
            F.expr(f"sum(if({is_sole_failure}, docs, 0)) AS docs_at_stake"),
            F.expr(f"sum(if({is_sole_failure}, words, 0)) AS words_at_stake"),
        )
    )
