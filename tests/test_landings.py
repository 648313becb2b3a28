"""Later landings win in the stored tables, whatever their rows hold; the rows are made up."""

from __future__ import annotations

import datetime as dt

from opslake.plans import crm, directory, licenses
from opslake.schemas import raw_schema


def entry(ou, title):
    return (f"CN=Ann,OU={ou},DC=test", {"objectClass": ["user"], "sAMAccountName": ["ann"], "title": [title]})


def test_moved_user_takes_the_later_title_and_a_replay_changes_nothing(spark):
    old, new = (spark.createDataFrame([e], raw_schema("directory_entries"))
                for e in (entry("Z", "Clerk"), entry("A", "Manager")))
    table = directory.load_directory_users(new, directory.load_directory_users(old, landing=1), 2)
    for current in (table, directory.load_directory_users(old, table, 1)):
        assert [tuple(r) for r in current.select("title", "distinguished_name").collect()] == [
            ("Manager", "CN=Ann,OU=Z,DC=test")]


def test_later_link_without_a_date_replaces_the_dated_one(spark):
    old, new = (spark.createDataFrame([("l1", "U1", "R1", "ann@test", name, "North", at)],
                                      "systemuserroleid string, systemuserid string, roleid string, domainname string, "
                                      "fullname string, businessunit_label string, assignedon timestamp")
                for name, at in (("Ann", dt.datetime(2025, 1, 1)), (None, None)))
    table = crm.load_crm_user_roles(new, crm.load_crm_user_roles(old, landing=1), 2)
    for current in (table, crm.load_crm_user_roles(old, table, 1)):
        assert [tuple(r) for r in current.select("user_id", "full_name", "assigned_on").collect()] == [("u1", None, None)]


def test_changed_product_takes_the_later_landing(spark):
    old, new = (spark.createDataFrame([("s1", "PLAN", "Enabled", used, (10, 0, 0), [])], raw_schema("cloud_skus"))
                for used in (9, 4))
    table = licenses.load_license_skus(new, target=licenses.load_license_skus(old, landing=1), landing=2)
    for current in (table, licenses.load_license_skus(old, target=table, landing=1)):
        assert [r.available_units for r in current.collect()] == [6]
