"""Typed, de-duplicated views of one folder of landed CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import landing
from funnelkit.sources.tables import CrmTables


class CrmData:
    """Lazily built typed tables shared by the jobs of one run.

    Nothing is computed until an action runs; each property is a plan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.raw = CrmTables(spark, tables_dir)

    def leads_latest(self, columns=None) -> DataFrame:
        """Latest lead states; ``columns`` limits what is read and carried."""
        return landing.leads_latest(self.raw.leads, columns)

    def appointments_flat(self, columns=None) -> DataFrame:
        return landing.appointments_flat(self.raw.appointments, columns)

    def sales_flat(self, columns=None) -> DataFrame:
        return landing.sales_flat(self.raw.gross_sales, columns)

    def valid_sales(self, columns=None) -> DataFrame:
        wanted = None if columns is None else [*columns, *landing.SALES_VALIDITY_COLUMNS]
        valid = landing.valid_sales(self.sales_flat(wanted))
        return valid if columns is None else valid.select(*dict.fromkeys(["quote_id", *columns]))

    def pending_quotes_flat(self) -> DataFrame:
        return landing.pending_quotes_flat(self.raw.pending_quotes)

    def payments_flat(self) -> DataFrame:
        return landing.payments_flat(self.raw.payments)

    def agent_leads_flat(self) -> DataFrame:
        return landing.agent_leads_flat(self.raw.agent_leads)

    def agent_bookings_flat(self) -> DataFrame:
        return landing.agent_bookings_flat(self.raw.agent_bookings)

    def followup_flat(self) -> DataFrame:
        return landing.followup_flat(self.raw.followup_activity)

    def roster_clean(self) -> DataFrame:
        return landing.roster_clean(self.raw.roster)

    def stores_clean(self) -> DataFrame:
        return landing.stores_clean(self.raw.stores)
