"""Declared schemas of the landed source tables.

Every landing is read with its schema stated here; nothing is inferred. The
names are the landing table names, stored as ``<landing>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "directory_entries": "dn string, attributes map<string, array<string>>",
    "topic_messages": "seq bigint, topic string, sent_at timestamp, key string, value string",
    "crm_roles": (
        "roleid string, name string, businessunitid string, businessunit_label string, "
        "parentroleid string, ismanaged boolean, iscustomizable string, createdon timestamp, "
        "modifiedon timestamp, componentstate int"
    ),
    "crm_user_roles": (
        "systemuserroleid string, systemuserid string, roleid string, domainname string, "
        "fullname string, businessunit_label string, assignedon timestamp"
    ),
    "cloud_skus": (
        "skuid string, skupartnumber string, capabilitystatus string, consumedunits int, "
        "prepaidunits struct<enabled:int, suspended:int, warning:int>, serviceplans array<string>"
    ),
    "cloud_users": (
        "id string, userprincipalname string, mail string, displayname string, department string, "
        "jobtitle string, accountenabled boolean, createddatetime string, "
        "assignedlicenses array<struct<skuid:string, disabledplans:array<string>>>"
    ),
    "ticket_snapshots": "seq bigint, fetched_at timestamp, page_no int, request string",
    "monitor_problems": (
        "eventid string, objectid string, name string, severity string, clock string, "
        "r_clock string, r_eventid string, acknowledged string, suppressed string, "
        "tags array<struct<tag:string, value:string>>, "
        "acknowledges array<struct<clock:string, message:string>>, pulled_at timestamp"
    ),
    "monitor_triggers": (
        "triggerid string, description string, priority string, status string, "
        "hosts array<struct<hostid:string, name:string, host:string>>, "
        "groups array<struct<name:string>>"
    ),
    "monitor_hosts": (
        "hostid string, host string, name string, status string, available string, error string, "
        "maintenance_status string, groups array<struct<name:string>>, "
        "parenttemplates array<struct<name:string>>, "
        "interfaces array<struct<ip:string, dns:string, port:string, type:string>>, "
        "inventory struct<os:string, os_full:string, hardware:string, location:string>"
    ),
    "endpoint_devices": (
        "device_id string, device_name string, os_name string, os_version string, "
        "ip_address string, domain string, group_name string, av_version string, "
        "last_visible timestamp, last_scan timestamp, av_bases_date timestamp, "
        "protection_status string, real_time_protection boolean, threats_detected int, "
        "threats_cured int, threats_quarantined int, encryption_status string, "
        "patch_status string, vulnerabilities_count int, is_managed boolean"
    ),
    "api_pages": "page_id bigint, source string, resource string, fetched_at timestamp, body string",
    "sheet_rows": "file string, sheet string, row_no int, cells array<string>",
}


def raw_schema(name: str) -> StructType:
    """The declared schema of landing table ``name``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


# Current-state tables: their keys and the columns a later change updates.
# ``None`` means every column is replaced by the last change.
TABLE_KEYS: dict[str, list[str]] = {
    "ad_users": ["sam_account"],
    "ad_computers": ["computer_name"],
    "ad_groups": ["group_name"],
    "ad_ous": ["distinguished_name"],
    "dynamics_roles": ["role_id"],
    "dynamics_user_roles": ["user_id", "role_id"],
    "sdp_tickets": ["ticket_id"],
    "ms365_license_skus": ["sku_id"],
    "ms365_user_licenses": ["user_id", "sku_id"],
    "zabbix_problems": ["problem_id"],
    "zabbix_hosts": ["host_id"],
    "kaspersky_devices": ["device_id"],
    "kaspersky_threat_summary": ["account"],
    "kaspersky_threat_events": ["file", "sheet", "row_no"],
    "assets_laptops": ["asset_tag", "serial_number"],
    "assets_other": ["file", "sheet", "row_no"],
}

UPDATE_COLUMNS: dict[str, list[str] | None] = {
    "ad_users": [
        "email", "display_name", "department", "title", "enabled", "locked_out",
        "last_logon", "modified", "is_service_account",
    ],
    "ad_computers": ["os", "os_version", "enabled", "last_logon", "modified"],
    "ad_groups": ["group_type", "member_count"],
    "ad_ous": ["ou_name", "description"],
    "dynamics_roles": ["role_name", "business_unit_id", "raw_payload"],
    "dynamics_user_roles": None,
    "sdp_tickets": [
        "subject", "status", "priority", "urgency", "impact", "category", "subcategory", "group",
        "technician", "requester", "requester_email", "site", "department", "mode", "due_by_time",
        "resolved_time", "closed_time", "first_response_time", "is_overdue",
        "is_first_response_overdue", "sla_violated", "source_raw",
    ],
    "ms365_license_skus": None,
    "ms365_user_licenses": None,
    "zabbix_problems": [
        "status", "acknowledged", "suppressed", "recovered_at", "duration_seconds",
        "ack_count", "tags",
    ],
    "zabbix_hosts": ["status", "available", "last_seen_at"],
    "kaspersky_threat_summary": None,
}
