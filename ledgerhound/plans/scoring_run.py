"""Score a ledger, run data quality checks and write the result as CSV."""

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Observation, Row, SparkSession
from pyspark.sql.functions import array, col, count_if

from ledgerhound.functions.risk import STANDARD_RULES, possible_scores
from ledgerhound.operators import quality, scoring
from ledgerhound.plans.ledger_files import read_ledger
from ledgerhound.reports import risk
from ledgerhound.schemas import INT, LONG, schema
from ledgerhound.sources.csv_files import write_csv
from ledgerhound.sources.literals import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    row_count: int
    scores: dict[str, float]
    priority_percentages: dict[str, Decimal]
    failed_checks: list[Row]


def score_ledger(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> ScoringReport:
    """Score the ledger at `input_path` with the standard rules and overwrite `output_path`.

    Failed checks are logged and reported but never fail the run. See `read_ledger` for the supported
    input formats. Checks and counts are observed during the write, so they need no extra scan.
    """
    scored = scoring.score(read_ledger(spark, input_path, quarantine_path))
    scores = possible_scores(STANDARD_RULES)
    observation = Observation()
    frequencies = array(
        *(count_if(col("risk_score") == score) for score in scores)
    ).alias("frequencies")
    checks = array(*quality.build_scored_ledger_checks(scored)).alias("checks")
    write_csv(scored.observe(observation, frequencies, checks), output_path)

    nonzero_counts = [
        (score, count)
        for score, count in zip(scores, observation.get["frequencies"])
        if count
    ]
    counts_df = create_literal_df(
        spark, schema(risk_score=INT, transaction_count=LONG), nonzero_counts
    )
    report = ScoringReport(
        sum(count for _, count in nonzero_counts),
        risk.summarize_scores(counts_df).first().asDict(),
        dict(risk.compute_priority_share(counts_df).collect()),
        quality.log_failed_checks(observation.get["checks"]),
    )
    log.info("Scored %d payments into %s", report.row_count, output_path)
    log.info("Scores: %s", report.scores)
    log.info(
        "Priorities: %s",
        ", ".join(
            f"{name} {share}%" for name, share in report.priority_percentages.items()
        ),
    )
    return report


def audit_ledger(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Score the ledger with the balance-audit rules and overwrite `output_path`, preserving existing ids."""
    write_csv(
        scoring.score_with_balance_audit(
            read_ledger(spark, input_path, quarantine_path)
        ),
        output_path,
    )
    log.info("Wrote the balance audit to %s", output_path)
