"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from opslake.plans import (assets, audits, checks, correlation, coverage, crm, directory, endpoints,
                           identity, jobs, kpis, licenses, membership, monitoring, people,
                           reports, threats, tickets, topic_log)

CASES = {
    "trigger_followers": (jobs.trigger_followers, monitoring.TRIGGER_FOLLOWERS_SQL),
    "field_history": (jobs.field_history, topic_log.FIELD_HISTORY_SQL),
    "person_identities": (jobs.person_identities, people.PERSON_IDENTITIES_SQL),
    "laptop_owners": (jobs.laptop_owners, people.LAPTOP_OWNERS_SQL),
    "ticket_backlog": (jobs.ticket_backlog, tickets.TICKET_BACKLOG_SQL),
    "topic_load_report": (jobs.topic_load_report, topic_log.TOPIC_LOAD_REPORT_SQL),
    "load_history_merge": (jobs.load_history_merge, topic_log.LOAD_HISTORY_MERGE_SQL),
    "stream_disaster_alerts": (jobs.stream_disaster_alerts, monitoring.DISASTER_ALERTS_SQL),
    "load_directory_users": (jobs.load_directory_users, directory.LOAD_DIRECTORY_USERS_SQL),
    "load_directory_computers": (jobs.load_directory_computers,
                                 directory.LOAD_DIRECTORY_COMPUTERS_SQL),
    "load_directory_groups": (jobs.load_directory_groups, directory.LOAD_DIRECTORY_GROUPS_SQL),
    "load_org_units": (jobs.load_org_units, directory.LOAD_ORG_UNITS_SQL),
    "group_direct_members": (jobs.group_direct_members, membership.GROUP_DIRECT_MEMBERS_SQL),
    "group_transitive_members": (jobs.group_transitive_members,
                                 membership.GROUP_TRANSITIVE_MEMBERS_SQL),
    "source_load_summary": (jobs.source_load_summary, audits.SOURCE_LOAD_SUMMARY_SQL),
    "table_row_counts": (jobs.table_row_counts, audits.TABLE_ROW_COUNTS_SQL),
    "report_identity": (jobs.report_identity, reports.REPORT_IDENTITY_SQL),
    "employee_master": (jobs.employee_master, identity.EMPLOYEE_MASTER_SQL),
    "identity_sync_status": (jobs.identity_sync_status, identity.IDENTITY_SYNC_STATUS_SQL),
    "identity_gap": (jobs.identity_gap, identity.IDENTITY_GAP_SQL),
    "users_no_laptop": (jobs.users_no_laptop, identity.USERS_NO_LAPTOP_SQL),
    "service_account_activity": (jobs.service_account_activity,
                                 identity.SERVICE_ACCOUNT_ACTIVITY_SQL),
    "service_account_reasons": (jobs.service_account_reasons, identity.SERVICE_ACCOUNT_REASONS_SQL),
    "slice_by_dimension": (jobs.slice_by_dimension, identity.SLICE_BY_DIMENSION_SQL),
    "directory_kpis": (jobs.directory_kpis, kpis.DIRECTORY_KPIS_SQL),
    "load_crm_user_roles": (jobs.load_crm_user_roles, crm.LOAD_CRM_USER_ROLES_SQL),
    "role_user_counts": (jobs.role_user_counts, crm.ROLE_USER_COUNTS_SQL),
    "orphan_roles": (jobs.orphan_roles, crm.ORPHAN_ROLES_SQL),
    "users_excessive_roles": (jobs.users_excessive_roles, crm.USERS_EXCESSIVE_ROLES_SQL),
    "governance_kpis": (jobs.governance_kpis, crm.GOVERNANCE_KPIS_SQL),
    "load_license_skus": (jobs.load_license_skus, licenses.LOAD_LICENSE_SKUS_SQL),
    "load_user_licenses": (jobs.load_user_licenses, licenses.LOAD_USER_LICENSES_SQL),
    "license_summary": (jobs.license_summary, licenses.LICENSE_SUMMARY_SQL),
    "license_by_department": (jobs.license_by_department, licenses.LICENSE_BY_DEPARTMENT_SQL),
    "license_kpis": (jobs.license_kpis, kpis.LICENSE_KPIS_SQL),
    "report_licenses": (jobs.report_licenses, reports.REPORT_LICENSES_SQL),
    "load_tickets": (jobs.load_tickets, tickets.LOAD_TICKETS_SQL),
    "quarantine_ticket_messages": (jobs.quarantine_ticket_messages,
                                   tickets.QUARANTINE_TICKET_MESSAGES_SQL),
    "extract_recent_tickets": (jobs.extract_recent_tickets, tickets.EXTRACT_RECENT_TICKETS_SQL),
    "ticket_daily_volume": (jobs.ticket_daily_volume, tickets.TICKET_DAILY_VOLUME_SQL),
    "sla_by_technician": (jobs.sla_by_technician, tickets.SLA_BY_TECHNICIAN_SQL),
    "open_tickets": (jobs.open_tickets, tickets.OPEN_TICKETS_SQL),
    "ticket_kpis": (jobs.ticket_kpis, tickets.TICKET_KPIS_SQL),
    "report_helpdesk": (jobs.report_helpdesk, reports.REPORT_HELPDESK_SQL),
    "load_problems": (jobs.load_problems, monitoring.LOAD_PROBLEMS_SQL),
    "load_hosts": (jobs.load_hosts, monitoring.LOAD_HOSTS_SQL),
    "extract_recent_problems": (jobs.extract_recent_problems,
                                monitoring.EXTRACT_RECENT_PROBLEMS_SQL),
    "active_problem_counts": (jobs.active_problem_counts, monitoring.ACTIVE_PROBLEM_COUNTS_SQL),
    "active_problems": (jobs.active_problems, monitoring.ACTIVE_PROBLEMS_SQL),
    "problem_trend": (jobs.problem_trend, monitoring.PROBLEM_TREND_SQL),
    "host_outages": (jobs.host_outages, monitoring.HOST_OUTAGES_SQL),
    "device_coverage": (jobs.device_coverage, coverage.DEVICE_COVERAGE_SQL),
    "leaver_access": (jobs.leaver_access, coverage.LEAVER_ACCESS_SQL),
    "monitoring_kpis": (jobs.monitoring_kpis, monitoring.MONITORING_KPIS_SQL),
    "report_infrastructure": (jobs.report_infrastructure, reports.REPORT_INFRASTRUCTURE_SQL),
    "endpoint_overview": (jobs.endpoint_overview, endpoints.ENDPOINT_OVERVIEW_SQL),
    "endpoint_kpis": (jobs.endpoint_kpis, kpis.ENDPOINT_KPIS_SQL),
    "ticket_alert_correlation": (jobs.ticket_alert_correlation,
                                 correlation.TICKET_ALERT_CORRELATION_SQL),
    "load_laptops": (jobs.load_laptops, assets.LOAD_LAPTOPS_SQL),
    "load_other_assets": (jobs.load_other_assets, assets.LOAD_OTHER_ASSETS_SQL),
    "laptops_summary": (jobs.laptops_summary, assets.LAPTOPS_SUMMARY_SQL),
    "laptops_unassigned": (jobs.laptops_unassigned, assets.LAPTOPS_UNASSIGNED_SQL),
    "asset_directory_match": (jobs.asset_directory_match, assets.ASSET_DIRECTORY_MATCH_SQL),
    "asset_load_summary": (jobs.asset_load_summary, assets.ASSET_LOAD_SUMMARY_SQL),
    "asset_kpis": (jobs.asset_kpis, assets.ASSET_KPIS_SQL),
    "report_assets": (jobs.report_assets, reports.REPORT_ASSETS_SQL),
    "load_threat_summary": (jobs.load_threat_summary, threats.LOAD_THREAT_SUMMARY_SQL),
    "load_threat_events": (jobs.load_threat_events, threats.LOAD_THREAT_EVENTS_SQL),
    "check_license_gap": (jobs.check_license_gap, checks.CHECK_LICENSE_GAP_SQL),
    "check_identity_gap": (jobs.check_identity_gap, checks.CHECK_IDENTITY_GAP_SQL),
    "check_no_laptop": (jobs.check_no_laptop, checks.CHECK_NO_LAPTOP_SQL),
    "check_unknown_requesters": (jobs.check_unknown_requesters,
                                 checks.CHECK_UNKNOWN_REQUESTERS_SQL),
    "check_active_alerts": (jobs.check_active_alerts, checks.CHECK_ACTIVE_ALERTS_SQL),
    "check_service_accounts": (jobs.check_service_accounts, checks.CHECK_SERVICE_ACCOUNTS_SQL),
    "check_endpoint_gap": (jobs.check_endpoint_gap, checks.CHECK_ENDPOINT_GAP_SQL),
    "kpi_status": (jobs.kpi_status, kpis.KPI_STATUS_SQL),
    "check_summary": (jobs.check_summary, checks.CHECK_SUMMARY_SQL),
    "report_executive": (jobs.report_executive, reports.REPORT_EXECUTIVE_SQL),
    "report_governance": (jobs.report_governance, reports.REPORT_GOVERNANCE_SQL),
}

# The odd-rows landing is compared under a non-UTC DuckDB session zone: the
# reference SQL states its days in UTC, so the zone must not matter.
LANDINGS = [("sf0.01", "UTC"), ("odd", "America/Los_Angeles")]


@pytest.mark.parametrize("landing,zone", LANDINGS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, landing, zone, name):
    path = os.path.join(data_dir, landing)
    if not os.path.isdir(path):
        pytest.skip(f"no {landing} landing under the test data folder")
    job, sql = CASES[name]
    problem = diff(job(spark, path), duck(path, zone), sql)
    assert problem == "", problem
