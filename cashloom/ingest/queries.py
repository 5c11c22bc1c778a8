"""Data quality checks on the landed API responses in a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.ingest import audits
from cashloom.ingest.extraction import Extraction
from cashloom.ingest.profile import profile_fields
from cashloom.settings import DEFAULT_SETTINGS, ExtractionSettings
from cashloom.sources.tables import open_job_input


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_job_input(spark, data_dir)["respostas_api"]


def raw_schema_profile(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the flattened columns observed in each resource's items."""
    return profile_fields(
        Extraction(_read_responses(spark, data_dir), settings).usable_pages
    )


def page_completeness_audit(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each paginated listing against its declared total."""
    return audits.check_page_completeness(_read_responses(spark, data_dir), settings)


def transfer_window_audit(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which of each run's yearly transfer windows were received."""
    return audits.get_transfer_window_outcomes(
        _read_responses(spark, data_dir), settings
    )


def payment_fetch_audit(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the outcomes of each run's payment requests."""
    return audits.get_payment_fetch_outcomes(_read_responses(spark, data_dir), settings)


def run_to_run_changes(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the installments added, removed or changed between consecutive runs."""
    return audits.detect_installment_changes(_read_responses(spark, data_dir), settings)
