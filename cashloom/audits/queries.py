"""Entry points that run the integrity checks on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.audits.keys import KEYED_TABLES, find_duplicate_ids
from cashloom.audits.links import count_orphaned_references
from cashloom.audits.reconciliation import find_unreconciled_installments
from cashloom.settings import DEFAULT_SETTINGS, DEFAULT_TODAY
from cashloom.sources.tables import open_job_input
from cashloom.star.installments import payment_candidates, recent_installments
from cashloom.star.payments import payment_fact
from cashloom.star.scope import build_company_scope


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the raw tables, distinguishing exact copies from conflicting versions."""
    raw_tables = open_job_input(spark, data_dir)
    return find_duplicate_ids({table: raw_tables[table] for table in KEYED_TABLES})


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's orphaned installment, contract, category and cost centre references."""
    return count_orphaned_references(open_job_input(spark, data_dir))


def payment_reconciliation(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Find installments in the follow-up window whose paid amount does not match their payments."""
    raw_tables = open_job_input(spark, data_dir)
    follow_up_days = DEFAULT_SETTINGS.follow_up_days
    recent_df = recent_installments(
        raw_tables["contas_receber"],
        raw_tables["contas_pagar"],
        build_company_scope(today),
        follow_up_days,
    )
    return find_unreconciled_installments(
        payment_candidates(recent_df), payment_fact(raw_tables["baixas"])
    )
