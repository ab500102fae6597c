"""Data quality checks that run before a table is published."""

import logging

from pyspark.sql import DataFrame

from varve.layout import CUSTOMERS
from varve.operators.checks import unique_key_check, unknown_bands
from varve.sources.published import Check
from varve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SNAPSHOT_KEY_CHECK = unique_key_check(*CUSTOMERS.snapshot_key)
VERSION_KEY_CHECK = unique_key_check(*CUSTOMERS.version_key)


def report_unknown_bands(warehouse: Warehouse, dataset_name: str) -> Check:
    """Return a non-blocking check that reports unknown labels in `unknown_bands/<dataset_name>`."""

    def check(df: DataFrame) -> None:
        report = warehouse.report(f"unknown_bands/{dataset_name}")
        if not report.replace(unknown_bands(df)).isEmpty():
            log.warning(
                "There are unknown band labels in %s; see %s", dataset_name, report.path
            )

    return check
