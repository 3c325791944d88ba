"""funnelkit: CRM sales-funnel analytics on Apache Spark.

Landed CRM reports (leads, appointments, sold and open quotes, payments, staff
activity) are typed and de-duplicated, leads are classified and linked to their
appointment and purchase through contact details, and the results feed funnel
summaries, dashboards, staff scorecards and table upkeep jobs.  Everything is a
DataFrame function, so Catalyst plans it and Spark runs it at any scale.
"""

__all__ = ["rules", "schemas"]
