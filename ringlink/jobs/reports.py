"""Export daily reports from stored outputs as tab-separated text under ``reports/<run day>``."""

from datetime import date

from pyspark.sql import DataFrame

from ringlink.jobs.detection import read_daily_result, read_all_results
from ringlink.jobs.publishing import read_archived_list
from ringlink.plans import reports
from ringlink.sources import tables
from ringlink.sources.warehouse import Warehouse


def export_flagged_members(warehouse: Warehouse, run_day: date) -> DataFrame:
    report = reports.flagged_members(
        read_daily_result(warehouse, run_day), warehouse.read(tables.MEMBER_FEATURES)
    )
    return warehouse.export(f"{run_day}/flagged_members", report)


def export_intercepted_orders(
    warehouse: Warehouse, run_day: date, stopped_orders: DataFrame
) -> DataFrame:
    details = warehouse.read(tables.DAILY_ORDER_DETAILS)
    report = reports.intercepted_orders(
        run_day, stopped_orders, details, read_archived_list(warehouse, run_day)
    )
    return warehouse.export(f"{run_day}/intercepted_orders", report)


def export_ring_statistics(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Export ring statistics for all stored runs, not just ``run_day``."""
    report = reports.ring_statistics(
        read_all_results(warehouse), warehouse.read(tables.MEMBERS_PER_PERIOD)
    )
    return warehouse.export(f"{run_day}/ring_statistics", report)


def withdraw_reports(warehouse: Warehouse, run_day: date) -> None:
    for name in ("flagged_members", "intercepted_orders", "ring_statistics"):
        warehouse.withdraw(f"{run_day}/{name}")
