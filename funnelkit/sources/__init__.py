"""Sources and sinks: landed Parquet tables, spreadsheets, workbook exports,
the CRM report service, and the exports and table versions jobs write."""

from funnelkit.sources.tables import CrmTables, read_table, table_path

__all__ = ["CrmTables", "read_table", "table_path"]
