"""Named tables and views for ad-hoc SQL and BI tools."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from opslake.plans import (assets, correlation, crm, endpoints, identity, licenses, monitoring,
                           tickets)


def views(estate, as_of: dt.datetime) -> dict[str, Callable[[], DataFrame]]:
    """What builds every analytical view, by its serving name, over an estate's tables."""
    e = estate
    return {
        "vw_employee_master": lambda: e.master,
        "vw_ad_entra_sync_status": lambda: identity.identity_sync_status(e.users, e.licenses),
        "vw_ad_entra_gap": lambda: identity.identity_gap(e.users, e.licenses),
        "vw_service_account_activity": lambda: identity.service_account_activity(e.users, as_of),
        "vw_service_accounts": lambda: identity.service_account_reasons(e.users),
        "vw_users_no_laptop": lambda: identity.users_no_laptop(e.master),
        "vw_license_summary": lambda: licenses.license_summary(e.skus, e.licenses),
        "vw_license_by_department": lambda: licenses.license_by_department(e.licenses, e.skus),
        "vw_role_user_counts": lambda: crm.role_user_counts(e.roles, e.user_roles),
        "vw_orphan_roles": lambda: crm.orphan_roles(e.roles, e.user_roles),
        "vw_users_excessive_roles": lambda: crm.users_excessive_roles(e.user_roles),
        "vw_sdp_daily_volume": lambda: tickets.ticket_daily_volume(e.tickets),
        "vw_sdp_sla_by_technician": lambda: tickets.sla_by_technician(e.tickets),
        "vw_sdp_open_tickets": lambda: tickets.open_tickets(e.tickets),
        "vw_laptops_summary": lambda: assets.laptops_summary(e.laptops, as_of.date()),
        "vw_laptops_unassigned": lambda: assets.laptops_unassigned(e.laptops),
        "vw_asset_ad_match": lambda: assets.asset_directory_match(e.laptops, e.computers),
        "vw_zabbix_active_problem_counts": lambda: monitoring.active_problem_counts(e.problems),
        "vw_zabbix_active_problems": lambda: monitoring.active_problems(e.problems, e.hosts, as_of),
        "vw_zabbix_problem_trend": lambda: monitoring.problem_trend(e.problems, as_of),
        "vw_kaspersky_overview": lambda: endpoints.endpoint_overview(e.devices, as_of),
        "vw_ticket_alert_correlation": lambda: correlation.ticket_alert_correlation(
            e.tickets, e.problems, e.devices, as_of),
    }


def register_views(estate, as_of: dt.datetime) -> list[str]:
    """Register the estate's tables and views as temporary views; returns their names."""
    named = {**estate.tables(), **{name: build() for name, build in views(estate, as_of).items()}}
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return list(named)
