"""Compaction and cleanup for tables that have accumulated many loads."""

import logging
from dataclasses import dataclass

from trialmill.errors import InputError
from trialmill.sources.warehouse import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceReport:
    """Data file counts, including unreferenced files, and the unreferenced folders left by other runs."""

    files_before: int
    files_after: int
    left_unused: list[str]


def maintain(table: Table) -> MaintenanceReport:
    """Compact the table's small files and delete unreferenced folders written by this run.

    Rows never change, even if the job is interrupted or rerun. A folder is unreferenced if the catalog does not
    point to it, regardless of age. Those written by other runs are only reported, as readers may still be using them.
    """
    if not table.exists():
        raise InputError(f"There is no table {table.name}.")
    files_before = table.stored_files()
    table.compact()
    unreferenced_folders = table.expire()
    report = MaintenanceReport(files_before, table.stored_files(), unreferenced_folders)
    log.info(
        "%s went from %d to %d files.",
        table.name,
        report.files_before,
        report.files_after,
    )
    return report
