"""Jobs over a folder of landed CRM tables.

Each public job takes ``(spark, tables_dir)`` plus optional parameters and
returns a DataFrame (writing its outputs when given folders): the funnel and
its summaries, lead/sales/appointment dashboards, staff scorecards, history
views and identity clusters.
"""
