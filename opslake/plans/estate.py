"""The loaded tables of one landing, built lazily as DataFrame plans.

``Estate`` names every current-state table of the serving model and builds it
from the landing folder on first use. Each table is one Catalyst plan over the
landed Parquet, so a view or check that uses three tables reads only those
landings, and only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from opslake.plans import (assets, crm, directory, endpoints, identity, licenses, monitoring,
                           threats, tickets)
from opslake.session import checkpoint_dir, prepare
from opslake.sources.landing import read_landing


class Estate:
    """Current-state tables built from the landing folder ``path``."""

    def __init__(self, spark: SparkSession, path: str,
                 sku_names: Mapping[str, str] | None = None,
                 stored: Mapping[str, DataFrame] | None = None):
        self.spark = prepare(spark)
        self.path = path
        self.sku_names = sku_names
        self._stored = dict(stored or {})

    def with_tables(self, stored: Mapping[str, DataFrame]) -> "Estate":
        """The same estate reading the given tables (by serving name) instead of rebuilding them."""
        return Estate(self.spark, self.path, self.sku_names, {**self._stored, **stored})

    def _pick(self, name: str, build):
        return self._stored[name] if name in self._stored else build()

    def raw(self, name: str) -> DataFrame:
        """A landed table with its declared schema."""
        return read_landing(self.spark, self.path, name)

    @cached_property
    def users(self) -> DataFrame:
        return self._pick("ad_users", lambda: directory.users_table(self.raw("directory_entries")))

    @cached_property
    def computers(self) -> DataFrame:
        return self._pick("ad_computers", lambda: directory.computers_table(self.raw("directory_entries")))

    @cached_property
    def groups(self) -> DataFrame:
        return self._pick("ad_groups", lambda: directory.groups_table(self.raw("directory_entries")))

    @cached_property
    def ous(self) -> DataFrame:
        return self._pick("ad_ous", lambda: directory.ous_table(self.raw("directory_entries")))

    @cached_property
    def roles(self) -> DataFrame:
        return self._pick("dynamics_roles", lambda: crm.roles_table(self.raw("crm_roles")))

    @cached_property
    def user_roles(self) -> DataFrame:
        return self._pick("dynamics_user_roles", lambda: crm.user_roles_table(self.raw("crm_user_roles")))

    @cached_property
    def skus(self) -> DataFrame:
        return self._pick("ms365_license_skus", lambda: licenses.skus_table(self.raw("cloud_skus"), self.sku_names))

    @cached_property
    def licenses(self) -> DataFrame:
        return self._pick("ms365_user_licenses", lambda: licenses.licenses_table(self.raw("cloud_users"), self.skus))

    @cached_property
    def tickets(self) -> DataFrame:
        return self._pick("sdp_tickets", lambda: tickets.tickets_table(self.raw("ticket_snapshots")))

    @cached_property
    def problems(self) -> DataFrame:
        return self._pick("zabbix_problems", lambda: monitoring.problems_table(self.raw("monitor_problems"), self.raw("monitor_triggers")))

    @cached_property
    def hosts(self) -> DataFrame:
        return self._pick("zabbix_hosts", lambda: monitoring.hosts_table(self.raw("monitor_hosts")))

    @cached_property
    def devices(self) -> DataFrame:
        return self._pick("kaspersky_devices", lambda: endpoints.devices_table(self.raw("endpoint_devices")))

    @cached_property
    def laptops(self) -> DataFrame:
        return self._pick("assets_laptops", lambda: assets.load_laptops(self.raw("sheet_rows")))

    @cached_property
    def other_assets(self) -> DataFrame:
        return self._pick("assets_other", lambda: assets.load_other_assets(self.raw("sheet_rows")))

    @cached_property
    def threat_summary(self) -> DataFrame:
        return self._pick("kaspersky_threat_summary", lambda: threats.threat_summary_table(self.raw("sheet_rows")))

    @cached_property
    def threat_events(self) -> DataFrame:
        return self._pick("kaspersky_threat_events", lambda: threats.normalize_threat_events(self.raw("sheet_rows")))

    @cached_property
    def master(self) -> DataFrame:
        return self._pick("employee_master",
                          lambda: identity.employee_master(self.users, self.licenses, self.laptops))

    # Serving names of the properties above, for materialising them.
    PROPERTIES = {
        "users": "ad_users", "computers": "ad_computers", "groups": "ad_groups", "ous": "ad_ous",
        "roles": "dynamics_roles", "user_roles": "dynamics_user_roles",
        "skus": "ms365_license_skus", "licenses": "ms365_user_licenses", "tickets": "sdp_tickets",
        "problems": "zabbix_problems", "hosts": "zabbix_hosts", "devices": "kaspersky_devices",
        "laptops": "assets_laptops", "other_assets": "assets_other",
        "threat_summary": "kaspersky_threat_summary", "threat_events": "kaspersky_threat_events",
        "master": "employee_master",
    }

    def materialized(self, *props: str, keep_going: bool = False) -> "Estate":
        """The same estate with the named tables computed once and written as checkpoints.

        Jobs that read a table several times (a KPI set, a report page) use this
        so each table is derived once; the checkpoint is a written table in the
        session's shared checkpoint folder, so a lost executor re-reads it
        instead of recomputing it. With ``keep_going``, a table that fails is left
        as it is, so that only what uses it fails.
        """
        checkpoint_dir(self.spark)
        stored = dict(self._stored)
        out = Estate(self.spark, self.path, self.sku_names, stored)
        for prop in props:
            try:
                stored[self.PROPERTIES[prop]] = getattr(out, prop).checkpoint(eager=True)
            except PySparkException:
                if not keep_going:
                    raise
            out = Estate(self.spark, self.path, self.sku_names, stored)
        return out

    def tables(self) -> dict[str, DataFrame]:
        """Every current-state table by its serving name."""
        return {
            "ad_users": self.users,
            "ad_computers": self.computers,
            "ad_groups": self.groups,
            "ad_ous": self.ous,
            "dynamics_roles": self.roles,
            "dynamics_user_roles": self.user_roles,
            "ms365_license_skus": self.skus,
            "ms365_user_licenses": self.licenses,
            "sdp_tickets": self.tickets,
            "zabbix_problems": self.problems,
            "zabbix_hosts": self.hosts,
            "kaspersky_devices": self.devices,
            "kaspersky_threat_summary": self.threat_summary,
            "kaspersky_threat_events": self.threat_events,
            "assets_laptops": self.laptops,
            "assets_other": self.other_assets,
        }
