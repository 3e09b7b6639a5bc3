"""Campaign comparison queries: user overlap, adjusted rankings and revenue attribution."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.analysis import campaigns
from twoarm.plans.reports import lift_report_by_campaign
from twoarm.sources.tables import TableReader


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user overlap, which explains why campaign reports do not sum to the total."""
    return campaigns.shared_users(TableReader(spark, data_dir).exposures())


def campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns that share enough users that they should be reported as one group."""
    return campaigns.linked_clusters(TableReader(spark, data_dir).exposures())


def campaign_false_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the Bonferroni, Holm and Benjamini-Hochberg corrections to campaign p-values."""
    return campaigns.adjust_p_values(lift_report_by_campaign(spark, data_dir))


def shrunk_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink campaign lifts towards the pooled lift so that small campaigns rank fairly."""
    return campaigns.shrink_lifts(lift_report_by_campaign(spark, data_dir))


def last_touch_vs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's last-touch attributed revenue with its incremental revenue."""
    tables = TableReader(spark, data_dir)
    return campaigns.compare_last_touch_attribution(
        tables.exposures(), tables.purchases()
    )
