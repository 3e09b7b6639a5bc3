"""Read Parquet tables, each stored as a file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    LOG_NAMES,
    OUTCOME_LOG,
    PURCHASE,
    clean_events,
    clean_exposures,
    clean_outcomes,
)
from twoarm.sources.deliveries import DeliveryArchive
from twoarm.sources.filesystem import literal_path

# Source table schemas. Monetary amounts are in micros despite the column names.
SCHEMAS = {
    EXPOSURE_LOG: """ts timestamp_ltz, user_id string, ab_test_group string, campaign_id bigint,
        cost_eur bigint, event_type string, audience string, file_day date""",
    OUTCOME_LOG: """ts timestamp_ltz, user_id string, partner_event string, revenue_eur bigint,
        appsflyer_deduplicated boolean, event_data string, audience string, file_day date""",
    "log_files": """file_id bigint, audience string, log_name string, file_day date,
        delivered_at timestamp_ltz, header_text string""",
    "log_lines": "line_id bigint, file_id bigint, line_text string",
    "audience_members": "user_id string, audience string",
    "audience_settings": """setting_id bigint, audience string, valid_from date,
        control_share double, reshuffle_date date, salt bigint""",
    "campaign_groups": "group_name string, campaign_id bigint",
    "report_runs": """run_id bigint, customer_name string, audiences array<string>,
        revenue_event string, first_date date, last_date date, outcome_first_date date,
        outcome_last_date date, group_names array<string>, per_campaign_results boolean,
        use_converters_for_significance boolean, use_deduplication boolean""",
    "spend_trials": """ts timestamp_ltz, user_id string, campaign_id bigint, spend_eur bigint,
        file_day date""",
    "trial_purchases": "ts timestamp_ltz, user_id string, revenue_eur bigint, file_day date",
}

# Historical data for each log, with one table per legacy schema.
STORED_TABLES = {
    EXPOSURE_LOG: ("stored_marks_old", "stored_marks"),
    OUTCOME_LOG: (
        "stored_outcomes_old",
        "stored_outcomes_old_noflag",
        "stored_outcomes",
        "stored_outcomes_noflag",
    ),
}
_BYTES_PER_CORE_AND_TRIGGER = 256 * 1024**2


@dataclass(frozen=True)
class TableReader:
    """Reads raw or cleaned tables under ``root``, in batch or streaming mode."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            literal_path(self.path(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with a micro-batch size limit scaled to the cluster."""
        batch_bytes = (
            _BYTES_PER_CORE_AND_TRIGGER * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # Use a glob so the table can be a single file. A plain path would have to be a folder.
        pattern = f"{literal_path(str(self.root))}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def stored(self, log_name: str) -> list[DataFrame]:
        """Read a log's legacy tables, each with its original schema."""
        paths = (literal_path(self.path(name)) for name in STORED_TABLES[log_name])
        return [self.spark.read.parquet(path) for path in paths]

    def deliveries(self) -> DeliveryArchive:
        """Return the archive of all delivered raw daily files."""
        return DeliveryArchive(self.read("log_files"), self.read("log_lines"))

    def logs(self) -> dict[str, DataFrame]:
        """Return both raw logs, keyed by name."""
        return {name: self.read(name) for name in LOG_NAMES}

    def exposures(self) -> DataFrame:
        """Return the cleaned exposure log."""
        return clean_exposures(self.read(EXPOSURE_LOG))

    def events(self) -> DataFrame:
        """Return the cleaned outcome log, including all app event types."""
        return clean_events(self.read(OUTCOME_LOG))

    def purchases(self) -> DataFrame:
        """Return the cleaned purchases from the outcome log."""
        return clean_outcomes(self.read(OUTCOME_LOG), PURCHASE)
