"""leasefunnel: Spark jobs for mall-leasing sales-funnel and staff-performance reporting.

The package reads a snapshot of ten CRM source tables (leads, deals, tasks,
comments, areas, malls, teams and staff) and builds two reporting marts,
``lead_insight`` and ``user_performance``, plus audits, dashboard reports and
streaming refreshes over the same data.  Everything is expressed with the
DataFrame API so that Catalyst plans the scans, joins and shuffles.
"""

__all__ = ["schemas"]
