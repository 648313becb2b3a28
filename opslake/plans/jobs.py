"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Every job builds
its plan from the landed tables under ``path`` (see ``Estate``), so the work
grows with the data; ``as_of`` replaces "now" and defaults to the end of the
landed period.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions.clock import instant, utc_date
from opslake.operators.dimension import slice_by_dimension as _slice
from opslake.operators.ranking import global_rank, top_k
from opslake.plans import (assets, audits, checks, coverage, crm, directory, endpoints, identity, kpis,
                           licenses, membership, monitoring, people, relationships, reports, sharing, tickets,
                           topic_log)
from opslake.plans.estate import Estate
from opslake.schemas import TABLE_KEYS
from opslake.session import as_of_or_default, checkpoint_dir
from opslake.sources.batches import append_new_events
from opslake.sources.topics import read_topics, to_topic_records, write_topic
from opslake.streaming.alerts import alert_table, stream_alerts
from opslake.streaming.ingest import Route, drain, table_counts
from opslake.streaming.topics import stream_topics


def _e(spark: SparkSession, path: str) -> Estate:
    return Estate(spark, path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/opslake-{purpose}-{uuid.uuid4().hex}"


# Directory ---------------------------------------------------------------

def load_directory_users(spark: SparkSession, path: str) -> DataFrame:
    """The current-state user table, one row per login."""
    return _e(spark, path).users


def load_directory_computers(spark: SparkSession, path: str) -> DataFrame:
    """The computer table keyed by computer name."""
    return _e(spark, path).computers


def load_directory_groups(spark: SparkSession, path: str) -> DataFrame:
    """The group table with decoded type, members and parent groups."""
    return _e(spark, path).groups


def load_org_units(spark: SparkSession, path: str) -> DataFrame:
    """The OU table with depth, parent and readable path."""
    return _e(spark, path).ous


def group_direct_members(spark: SparkSession, path: str) -> DataFrame:
    """Every group-to-member edge with per-group member counts."""
    return membership.group_direct_members(_e(spark, path).groups)


def group_transitive_members(spark: SparkSession, path: str) -> DataFrame:
    """All members of every group through nested groups."""
    edges = membership.group_direct_members(_e(spark, path).groups)
    return membership.group_transitive_members(spark, edges)


def source_load_summary(spark: SparkSession, path: str) -> DataFrame:
    """One-row load audit of users, computers and licence rows."""
    e = _e(spark, path)
    return audits.source_load_summary(e.users, e.computers, e.licenses)


def report_identity(spark: SparkSession, path: str) -> DataFrame:
    """Accounts per OU path, department and status."""
    e = _e(spark, path)
    return reports.report_identity(e.users, e.ous)


# Identity ----------------------------------------------------------------

def employee_master(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-service account with cloud identity, licences and laptop."""
    return _e(spark, path).master


def identity_sync_status(spark: SparkSession, path: str) -> DataFrame:
    """Sync status of every non-service account."""
    e = _e(spark, path)
    return identity.identity_sync_status(e.users, e.licenses)


def identity_gap(spark: SparkSession, path: str) -> DataFrame:
    """Accounts missing on one side of the directory/cloud pair."""
    e = _e(spark, path)
    return identity.identity_gap(e.users, e.licenses)


def service_account_activity(spark: SparkSession, path: str,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Service accounts graded by last logon."""
    return identity.service_account_activity(_e(spark, path).users, as_of_or_default(as_of))


def service_account_reasons(spark: SparkSession, path: str) -> DataFrame:
    """Accounts needing review and why."""
    return identity.service_account_reasons(_e(spark, path).users)


def users_no_laptop(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Employees with no laptop whose cloud account is not disabled."""
    return identity.users_no_laptop(_e(spark, path).master, strict)


def directory_kpis(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Directory dashboard measures."""
    e = _e(spark, path).materialized("users", "licenses")
    return _directory_kpis(e, as_of_or_default(as_of))


def _directory_kpis(e: Estate, as_of: dt.datetime) -> DataFrame:
    sync = identity.identity_sync_status(e.users, e.licenses)
    return kpis.directory_kpis(e.users, sync, identity.users_no_laptop(e.master), as_of)


# Roles -------------------------------------------------------------------

def load_crm_roles(spark: SparkSession, path: str) -> DataFrame:
    """The role table, one row per role id."""
    return _e(spark, path).roles


def load_crm_user_roles(spark: SparkSession, path: str) -> DataFrame:
    """The user-to-role table, one row per user and role."""
    return _e(spark, path).user_roles


def role_user_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct users per role name, business unit and inherited flag."""
    e = _e(spark, path)
    return crm.role_user_counts(e.roles, e.user_roles)


def orphan_roles(spark: SparkSession, path: str) -> DataFrame:
    """Roles no user holds."""
    e = _e(spark, path)
    return crm.orphan_roles(e.roles, e.user_roles)


def users_excessive_roles(spark: SparkSession, path: str, max_roles: int = 5) -> DataFrame:
    """Users with more than ``max_roles`` role links, largest first."""
    return crm.users_excessive_roles(_e(spark, path).user_roles, max_roles)


def governance_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Orphan roles and users with excessive role links."""
    e = _e(spark, path)
    return kpis.governance_kpis(crm.orphan_roles(e.roles, e.user_roles), e.user_roles)


def report_governance(spark: SparkSession, path: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Roles-per-user histogram, department by role and review counts."""
    e = _e(spark, path).materialized("users", "user_roles")
    return _report_governance(e, as_of_or_default(as_of))[0]


def _report_governance(e: Estate, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    today = dt.datetime.combine(as_of.astimezone(dt.timezone.utc).date(), dt.time(),
                                tzinfo=dt.timezone.utc)
    stale = e.users.where(F.col("enabled") & ~F.col("is_service_account")
                          & (F.col("last_logon").isNull()
                             | (F.col("last_logon") < instant(today - dt.timedelta(days=90)))))
    return reports.report_governance(
        e.user_roles, e.roles, e.master, identity.service_account_reasons(e.users),
        crm.users_excessive_roles(e.user_roles), stale)


# Licences ----------------------------------------------------------------

def load_license_skus(spark: SparkSession, path: str) -> DataFrame:
    """The licence product table."""
    return _e(spark, path).skus


def load_user_licenses(spark: SparkSession, path: str, keep_unlicensed: bool = True) -> DataFrame:
    """One row per cloud user and licence; unlicensed users get one No License row."""
    e = _e(spark, path)
    return licenses.licenses_table(e.raw("cloud_users"), e.skus, keep_unlicensed)


def license_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per-product totals with assigned users and departments."""
    e = _e(spark, path)
    return licenses.license_summary(e.skus, e.licenses)


def license_by_department(spark: SparkSession, path: str) -> DataFrame:
    """Licensed users per department and product."""
    e = _e(spark, path)
    return licenses.license_by_department(e.licenses, e.skus)


def license_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Licence dashboard measures."""
    e = _e(spark, path).materialized("licenses")
    return kpis.license_kpis(e.skus, e.licenses, e.master)


def report_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Licence page data."""
    e = _e(spark, path)
    return reports.report_licenses(licenses.license_summary(e.skus, e.licenses),
                                   licenses.license_by_department(e.licenses, e.skus))


# Tickets -----------------------------------------------------------------

def load_tickets(spark: SparkSession, path: str) -> DataFrame:
    """The current ticket table, one row per ticket."""
    return _e(spark, path).tickets


def quarantine_ticket_messages(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots that cannot be decoded, one row per seq."""
    return tickets.quarantine_ticket_messages(_e(spark, path).raw("ticket_snapshots"))[0]


def extract_recent_tickets(spark: SparkSession, path: str, as_of: dt.datetime | None = None,
                           days: float | None = 30) -> DataFrame:
    """Tickets created in the last ``days`` before ``as_of``, newest first."""
    rows = tickets.extract_recent_tickets(_e(spark, path).tickets, as_of_or_default(as_of), days)
    return global_rank(rows, [F.col("created_time").desc(), F.col("ticket_id").desc()])


def publish_ticket_messages(spark: SparkSession, path: str, sink: str | None = None) -> DataFrame:
    """Publish the ticket table as keyed JSON messages and return what the sink holds.

    ``sink`` is the folder to append to, by default a fresh one in the session's shared
    checkpoint folder.
    """
    target = sink or scratch_folder(spark, "messages")
    write_topic(to_topic_records(_e(spark, path).tickets, "sdp.tickets.raw"), target)
    return read_topics(spark, target)


def publish_source_messages(spark: SparkSession, path: str, sink: str | None = None) -> DataFrame:
    """Publish the directory, role, monitoring and licence tables as keyed JSON messages
    and return what the sink holds."""
    e = _e(spark, path)
    tables = {
        "ad.users.raw": e.users, "ad.computers.raw": e.computers, "ad.groups.raw": e.groups, "ad.ous.raw": e.ous,
        "dynamics.roles.raw": e.roles, "dynamics.userroles.raw": e.user_roles, "zabbix.problems.raw": e.problems,
        "zabbix.hosts.raw": e.hosts, "ms365.licenses.skus.raw": e.skus, "ms365.licenses.users.raw": e.licenses,
    }
    target = sink or scratch_folder(spark, "messages")
    write_topic(reduce(DataFrame.unionByName, [to_topic_records(table, topic) for topic, table in tables.items()]), target)
    return read_topics(spark, target)


def ticket_daily_volume(spark: SparkSession, path: str) -> DataFrame:
    """Tickets per day, status, priority and category."""
    return tickets.ticket_daily_volume(_e(spark, path).tickets)


def ticket_backlog(spark: SparkSession, path: str, first_day: dt.date = dt.date(2025, 9, 1),
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Open and overdue tickets of each support group at the end of every day before ``as_of``."""
    last_day = as_of_or_default(as_of).astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)
    return tickets.ticket_backlog(_e(spark, path).tickets, first_day, last_day)


def sla_by_technician(spark: SparkSession, path: str) -> DataFrame:
    """SLA compliance and resolution time per technician and group."""
    return tickets.sla_by_technician(_e(spark, path).tickets)


def open_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Open and overdue tickets per category, priority, group and technician."""
    return tickets.open_tickets(_e(spark, path).tickets)


def ticket_kpis(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Helpdesk dashboard measures."""
    return kpis.ticket_kpis(_e(spark, path).tickets, as_of_or_default(as_of))


def report_helpdesk(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Helpdesk page data."""
    return reports.report_helpdesk(_e(spark, path).tickets, as_of_or_default(as_of))


def slice_by_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Tickets per requester department along the ticket-to-employee relationship."""
    e = _e(spark, path)
    return _slice(e.tickets, F.col("requester_email"), e.master, "canonical_email",
                  ["department"], ["sam_account"], "ticket_count")


def slice_relationships(spark: SparkSession, path: str, filters: dict[str, str] | None = None) -> DataFrame:
    """Licences, roles, laptops, devices, problems and accounts by what they relate to."""
    return relationships.slice_relationships(_e(spark, path).materialized("users", "licenses", "computers", "master"), filters)


def kpis_by_group(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Monitoring, licence, directory and role measures per host group, product, department and unit."""
    e = _e(spark, path).materialized("users", "licenses", "master")
    a = as_of_or_default(as_of)
    department, unit = ["department"], ["business_unit"]
    grouped = [
        (kpis.monitoring_kpis(e.problems, e.hosts, a, ["host_group"]), "host_group"),
        (kpis.product_kpis(e.skus, ["friendly_name"]), "friendly_name"),
        (kpis.unlicensed_kpis(e.master, department), "department"),
        (kpis.directory_kpis(e.users, identity.identity_sync_status(e.users, e.licenses),
                             identity.users_no_laptop(e.master), a, department), "department"),
        (kpis.governance_kpis(crm.orphan_roles(e.roles, e.user_roles), e.user_roles, by=unit), "business_unit"),
    ]
    return reduce(DataFrame.unionByName, [kpis.by_group(frame, group) for frame, group in grouped])


# Monitoring --------------------------------------------------------------

def load_problems(spark: SparkSession, path: str) -> DataFrame:
    """The problem table, one row per event."""
    return _e(spark, path).problems


def load_hosts(spark: SparkSession, path: str) -> DataFrame:
    """The host table with status and availability labels."""
    return _e(spark, path).hosts.select(*monitoring.HOST_COLUMNS)


def extract_recent_problems(spark: SparkSession, path: str, as_of: dt.datetime | None = None,
                            days: float = 7, limit: int = 5000) -> DataFrame:
    """Problems of the last ``days``, newest event first, at most ``limit``."""
    rows = monitoring.extract_recent_problems(_e(spark, path).raw("monitor_problems"),
                                              as_of_or_default(as_of), days, limit)
    return top_k(rows, [F.col("problem_id").desc()], limit)


def active_problem_counts(spark: SparkSession, path: str) -> DataFrame:
    """Open problems per severity and host group."""
    return monitoring.active_problem_counts(_e(spark, path).problems)


def active_problems(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Open problems with host group, address and age."""
    e = _e(spark, path)
    return monitoring.active_problems(e.problems, e.hosts, as_of_or_default(as_of))


def trigger_followers(spark: SparkSession, path: str, window: int = 600) -> DataFrame:
    """Triggers that tend to start shortly after another one on the same host."""
    return monitoring.trigger_followers(_e(spark, path).problems, window)


def host_outages(spark: SparkSession, path: str) -> DataFrame:
    """Outages of each host with their length."""
    return monitoring.host_outages(_e(spark, path).problems)


def problem_trend(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Daily problem counts and mean duration per severity."""
    return monitoring.problem_trend(_e(spark, path).problems, as_of_or_default(as_of))


def monitoring_kpis(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Monitoring dashboard measures."""
    e = _e(spark, path)
    return kpis.monitoring_kpis(e.problems, e.hosts, as_of_or_default(as_of))


def report_infrastructure(spark: SparkSession, path: str) -> DataFrame:
    """Infrastructure page data."""
    e = _e(spark, path)
    return reports.report_infrastructure(e.problems, e.hosts, e.devices, e.threat_events)


# Endpoints ---------------------------------------------------------------

def endpoint_overview(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Managed devices per group and protection status."""
    return endpoints.endpoint_overview(_e(spark, path).devices, as_of_or_default(as_of))


def endpoint_kpis(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Antivirus dashboard measures."""
    return kpis.endpoint_kpis(_e(spark, path).devices, as_of_or_default(as_of))


def ticket_alert_correlation(spark: SparkSession, path: str,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Per day of the last 30: tickets, alerts and the fleet's critical device count."""
    e = _e(spark, path)
    from opslake.plans.correlation import ticket_alert_correlation as corr

    return corr(e.tickets, e.problems, e.devices, as_of_or_default(as_of))


# Assets ------------------------------------------------------------------

def load_laptops(spark: SparkSession, path: str) -> DataFrame:
    """The consolidated, de-duplicated laptop table."""
    return _e(spark, path).laptops


def load_other_assets(spark: SparkSession, path: str) -> DataFrame:
    """The non-laptop asset table."""
    return _e(spark, path).other_assets


def laptops_summary(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Laptops per department, site, status and brand with warranty counts."""
    day = as_of_or_default(as_of).astimezone(dt.timezone.utc).date()
    return assets.laptops_summary(_e(spark, path).laptops, day)


def laptops_unassigned(spark: SparkSession, path: str) -> DataFrame:
    """In-stock laptops nobody is assigned to."""
    return assets.laptops_unassigned(_e(spark, path).laptops).select(
        "asset_tag", "computer_name", "serial_number", "brand", "model", "assigned_to",
        "department", "site", "status", "lifecycle_stage")


def asset_directory_match(spark: SparkSession, path: str) -> DataFrame:
    """Laptops matched to directory computers by tag."""
    e = _e(spark, path)
    return assets.asset_directory_match(e.laptops, e.computers)


def asset_load_summary(spark: SparkSession, path: str) -> DataFrame:
    """Laptops per stage and other assets per type, ranked."""
    e = _e(spark, path)
    return audits.asset_load_summary(e.laptops, e.other_assets)


def asset_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Laptop dashboard measures."""
    return kpis.asset_kpis(_e(spark, path).laptops)


def report_assets(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Asset page data."""
    e = _e(spark, path)
    return reports.report_assets(e.laptops, e.other_assets, k)[0]


def report_executive(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Executive page data."""
    e = _e(spark, path).materialized("users", "licenses", "laptops", "master")
    a = as_of_or_default(as_of)
    frames = [_directory_kpis(e, a), kpis.ticket_kpis(e.tickets, a), kpis.endpoint_kpis(e.devices, a),
              kpis.monitoring_kpis(e.problems, e.hosts, a),
              kpis.license_kpis(e.skus, e.licenses, e.master), kpis.asset_kpis(e.laptops)]
    return reports.report_executive(frames, e.laptops, e.master)


# Threat reports ----------------------------------------------------------

def load_threat_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per-account threat totals from the report Summary sheets."""
    return _e(spark, path).threat_summary


def load_threat_events(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Append the detection events of the report Details sheets to the event table and return it.

    Reports that are loaded again add nothing. ``table`` is the event table's folder, by
    default a fresh one in the session's shared checkpoint folder.
    """
    stored = table or scratch_folder(spark, "threat-events")
    return append_new_events(_e(spark, path).threat_events, stored, TABLE_KEYS["kaspersky_threat_events"], "file")


# Checks and KPI grades ---------------------------------------------------

def check_license_gap(spark: SparkSession, path: str) -> DataFrame:
    """Enabled employees with no licence."""
    e = _e(spark, path)
    return checks.check_license_gap(e.master, e.licenses)


def check_identity_gap(spark: SparkSession, path: str) -> DataFrame:
    """Identity gaps ordered for review."""
    e = _e(spark, path)
    return checks.check_identity_gap(identity.identity_gap(e.users, e.licenses))


def check_no_laptop(spark: SparkSession, path: str) -> DataFrame:
    """Employees without a laptop, ordered for review."""
    return checks.check_no_laptop(identity.users_no_laptop(_e(spark, path).master))


def check_shadow_devices(spark: SparkSession, path: str) -> DataFrame:
    """Monitored hosts no directory computer names."""
    e = _e(spark, path)
    return checks.check_shadow_devices(e.hosts, e.computers)


def check_unknown_requesters(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    """The newest tickets from requesters unknown to the directory."""
    e = _e(spark, path)
    return checks.check_unknown_requesters(e.tickets, e.users, limit)


def check_active_alerts(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Open High or Disaster problems, longest running first."""
    e = _e(spark, path)
    return checks.check_active_alerts(
        monitoring.active_problems(e.problems, e.hosts, as_of_or_default(as_of)))


def check_service_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts to review, ordered by name."""
    return checks.check_service_accounts(identity.service_account_reasons(_e(spark, path).users))


def check_endpoint_gap(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Directory computers with missing or outdated antivirus."""
    e = _e(spark, path)
    return endpoints.check_endpoint_gap(e.computers, e.devices, as_of_or_default(as_of))


def check_summary(spark: SparkSession, path: str, check: str = "all",
                  as_of: dt.datetime | None = None, findings: str | None = None) -> DataFrame:
    """Finding count and status per audit check.

    The findings of each check are written to ``findings``, by default a fresh folder in
    the session's shared checkpoint folder; ``plans.checks.first_findings`` reads the first ones.
    """
    e = _e(spark, path).materialized("users", "computers", "licenses", "laptops", "master",
                                     "tickets", "problems", "hosts", keep_going=True)
    return checks.run_checks(spark, checks.default_checks(e, as_of_or_default(as_of)),
                             findings or scratch_folder(spark, "findings"), check)


def kpi_status(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Green, yellow or red grades of the nine headline KPIs."""
    e = _e(spark, path).materialized("users", "licenses", "laptops", "master")
    a = as_of_or_default(as_of)
    frames = [kpis.license_kpis(e.skus, e.licenses, e.master), kpis.endpoint_kpis(e.devices, a),
              kpis.monitoring_kpis(e.problems, e.hosts, a), kpis.ticket_kpis(e.tickets, a),
              _directory_kpis(e, a), kpis.asset_kpis(e.laptops)]
    return kpis.kpi_status(frames)


# Across systems -----------------------------------------------------------

def device_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Which of asset list, directory, monitoring and antivirus know each device."""
    e = _e(spark, path)
    return coverage.device_coverage(e.laptops, e.computers, e.hosts, e.devices)


def person_identities(spark: SparkSession, path: str) -> DataFrame:
    """Every directory, cloud, CRM and helpdesk record with the person it belongs to."""
    e = _e(spark, path)
    return people.person_identities(e.users, e.raw("cloud_users"), e.user_roles, e.tickets)


def laptop_owners(spark: SparkSession, path: str, max_distance: int = 2) -> DataFrame:
    """The directory account whose name is nearest to the one typed as a laptop's holder."""
    e = _e(spark, path)
    return people.laptop_owners(e.laptops, e.users, max_distance)


def anonymized_dataset(spark: SparkSession, path: str, secret: bytes | None = None, copy: str | None = None) -> DataFrame:
    """Write a copy of the estate with stand-ins for people and devices, and return its rows.

    Without a ``secret`` a random one is used and forgotten, so the stand-ins are good for
    this copy only. It goes to the folder ``copy``, by default a fresh one in the session's
    shared checkpoint folder.
    """
    e = _e(spark, path)
    tables = {"load_directory_users": e.users, "load_directory_computers": e.computers, "load_user_licenses": e.licenses,
              "load_crm_user_roles": e.user_roles, "load_tickets": e.tickets, "load_laptops": e.laptops}
    return sharing.write_shared_copy(spark, tables, secret or secrets.token_bytes(32), copy or scratch_folder(spark, "shared-copy"))


def leaver_access(spark: SparkSession, path: str) -> DataFrame:
    """Disabled accounts that still hold cloud access, licences, roles, groups or laptops."""
    e = _e(spark, path)
    return coverage.leaver_access(e.users, e.licenses, e.user_roles, e.laptops)


def read_api_pages(spark: SparkSession, path: str, rejected: str | None = None) -> DataFrame:
    """One row per record of the landed API pages.

    Rejected pages are written to the folder ``rejected`` with their reason; by
    default to a fresh one in the session's shared checkpoint folder.
    """
    records, bad = coverage.page_records(_e(spark, path).raw("api_pages"))
    bad.write.parquet(rejected or scratch_folder(spark, "rejected-pages"))
    return records


# Audits and orchestration ------------------------------------------------

def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Row count per loaded table."""
    return audits.table_row_counts(_e(spark, path).tables())


def without_key(normalize, *keys: str):
    """What a load leaves out: normalised rows that lack a part of their key."""
    missing = F.coalesce(*[F.when(F.col(k).isNull(), F.lit(f"missing {k}")) for k in keys])

    def rejected(rows: DataFrame) -> DataFrame:
        return normalize(rows).withColumn("reject_reason", missing).where(F.col("reject_reason").isNotNull())
    return rejected


def drain_routes(spark: SparkSession, path: str) -> list[Route]:
    """The landed sources routed to their tables, each merge as in its batch load."""
    triggers = Estate(spark, path).raw("monitor_triggers")
    entries = "directory_entries"
    return [
        Route("ad_users", entries, lambda b, n: directory.load_directory_users(b, landing=n),
              without_key(directory.normalize_directory_users, "sam_account")),
        Route("ad_computers", entries, lambda b, n: directory.load_directory_computers(b, landing=n),
              without_key(directory.normalize_directory_computers, "computer_name")),
        Route("ad_groups", entries, lambda b, n: directory.load_directory_groups(b, landing=n),
              without_key(directory.normalize_directory_groups, "group_name")),
        Route("ad_ous", entries, lambda b, n: directory.load_org_units(b, landing=n),
              without_key(directory.normalize_org_units, "distinguished_name")),
        Route("dynamics_roles", "crm_roles", lambda b, n: crm.load_crm_roles(b, landing=n)[0],
              lambda b: crm.load_crm_roles(b)[1]),
        Route("dynamics_user_roles", "crm_user_roles", lambda b, n: crm.load_crm_user_roles(b, landing=n),
              without_key(crm.normalize_user_roles, "user_id", "role_id")),
        Route("zabbix_problems", "monitor_problems", lambda b, _: monitoring.load_problems(b, triggers),
              without_key(monitoring.normalize_problems, "problem_id")),
        Route("zabbix_hosts", "monitor_hosts", lambda b, _: monitoring.load_hosts(b),
              without_key(monitoring.normalize_hosts, "host_id")),
    ]


def drain_topics(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Stream every routed landing into its table until caught up; row count per table.

    Without a ``warehouse`` the tables are written to a fresh folder in the
    session's shared checkpoint folder. ``streaming.ingest.table_counts`` also counts
    the records that each route rejected.
    """
    base = scratch_folder(spark, "drain") if warehouse is None else warehouse
    routes = drain_routes(Estate(spark, path).spark, path)
    drain(spark, path, routes, base)
    return table_counts(spark, base, routes).select("target", "row_count")


def load_history_merge(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Apply the message log's landings day by day and return the current row of every key.

    Messages are appended to the records under ``warehouse``, by default a fresh folder in
    the session's shared checkpoint folder. Applying a day again changes nothing.
    """
    messages = _e(spark, path).raw("topic_messages")
    records = f"{scratch_folder(spark, 'history') if warehouse is None else warehouse}/records"
    day = utc_date(F.col("sent_at"))
    for landing in messages.select(day.alias("day")).distinct().orderBy("day").collect():
        topic_log.append_messages(messages.where(day == F.lit(landing.day)), records)
    return topic_log.current_records(topic_log.stored_records(spark, records))


def field_history(spark: SparkSession, path: str, rejected: str | None = None) -> DataFrame:
    """From when to when each field of the logged records held which value.

    Bad messages are written to the folder ``rejected`` with their reason; by default to a
    fresh one in the session's shared checkpoint folder.
    """
    return topic_log.field_history(_e(spark, path).raw("topic_messages"), rejected or scratch_folder(spark, "rejected-messages"))


def topic_load_report(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Stream the message log into its tables until caught up and report per topic what was loaded."""
    base = scratch_folder(spark, "topics") if warehouse is None else warehouse
    return topic_log.load_report(stream_topics(_e(spark, path).spark, path, base))


def stream_disaster_alerts(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Stream the monitoring pulls until caught up and return the alert of every Disaster problem."""
    base = scratch_folder(spark, "alerts") if warehouse is None else warehouse
    stream_alerts(_e(spark, path).spark, path, base)
    return alert_table(spark, base)


def register_views(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Register every table and view as a temporary view; row count per registered name."""
    from opslake.plans.catalog import register_views as _register

    e = Estate(spark, path).materialized("users", "computers", "licenses", "laptops", "master",
                                         "tickets", "problems", "hosts")
    names = _register(e, as_of_or_default(as_of))
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_refresh(spark: SparkSession, path: str, warehouse: str | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Load every source, rebuild views, run all checks and KPIs, and return the run log."""
    from opslake.plans.refresh import weekly_refresh as _refresh

    base = scratch_folder(spark, "refresh") if warehouse is None else warehouse
    return _refresh(Estate(spark, path), base, as_of_or_default(as_of))
