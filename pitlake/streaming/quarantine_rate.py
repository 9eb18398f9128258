"""Document quarantine rate over seven-day sliding windows. The rate spikes when the source schema drifts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Zone
from pitlake.streaming.flows import Flow, run_until_caught_up

QUARANTINE_RATES = TableSpec(
    "quarantine_rates",
    "Documents and quarantined documents per seven days of file time, starting at each UTC midnight",
    """period_start timestamp, period_end timestamp, document_count bigint, quarantined_count bigint,
       quarantine_rate double""",
)
# Two partitions suffice: rows are pre-aggregated before the shuffle, and the state is two counters per calendar day.
_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def compute_quarantine_rates(raw_df: DataFrame) -> DataFrame:
    """Compute the quarantine rate per sliding window for a batch or streaming DataFrame of raw documents."""
    window_counts_df = raw_df.groupBy(
        F.window("source_file_load_date", "7 days", "1 day")
    ).agg(
        F.count("*").alias("document_count"),
        F.count("rescued_data").alias("quarantined_count"),
    )
    return window_counts_df.selectExpr(
        "window.start AS period_start",
        "window.end AS period_end",
        "document_count",
        "quarantined_count",
        "quarantined_count / document_count AS quarantine_rate",
    )


def update_quarantine_rates(raw_df: DataFrame, analytics: Zone) -> None:
    """Update the rates table with new rows from a raw stream. There is no watermark, so late rows still count."""
    table = analytics.table(QUARANTINE_RATES)

    def overwrite_rates(rates_df: DataFrame, _: str) -> None:
        table.replace(rates_df)

    run_until_caught_up(
        Flow(
            compute_quarantine_rates(raw_df),
            table,
            overwrite_rates,
            output_mode="complete",
            settings=_STATE_SETTINGS,
        )
    )
