"""Entry points that run each streaming job over all available data in a folder of raw tables.

Reusing an ``output`` folder resumes the job from its checkpoint and processes only new files. If
``output`` is omitted, the job starts from the beginning in a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cashloom.session import create_scratch_folder
from cashloom.sources.tables import open_job_input
from cashloom.streaming.installments import (
    InstallmentUpsert,
    PaymentMatching,
    RealisedCash,
)
from cashloom.streaming.job import StreamJob
from cashloom.streaming.responses import ResponseIngest
from cashloom.streaming.sales import ContractMetrics, RevenueFigures
from cashloom.streaming.scenarios import ScenarioTotals


def _run_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return job_cls(
        open_job_input(spark, data_dir), output or create_scratch_folder(spark)
    ).catch_up()


def response_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the outcome of each API call's latest attempt."""
    return _run_stream_job(ResponseIngest, spark, data_dir, output)


def installment_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest version of each installment."""
    return _run_stream_job(InstallmentUpsert, spark, data_dir, output)


def realised_cash(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return realised cash flow per company and day."""
    return _run_stream_job(RealisedCash, spark, data_dir, output)


def payment_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the settlement status of each receivable."""
    return _run_stream_job(PaymentMatching, spark, data_dir, output)


def revenue_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return recurring revenue, client count and average ticket per company and month."""
    return _run_stream_job(RevenueFigures, spark, data_dir, output)


def contract_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the billing history and renewal value of each contract."""
    return _run_stream_job(ContractMetrics, spark, data_dir, output)


def scenario_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the monthly totals of each company's latest saved projections."""
    return _run_stream_job(ScenarioTotals, spark, data_dir, output)
