"""Fact tables counted by the attributes of the dimension each relates to."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators.dimension import slice_by_dimension


@dataclass(frozen=True)
class Relationship:
    """Facts relate to the dimension row whose key they name; ``tie`` picks among equal keys."""

    fact: str
    fact_key: str
    dimension: str
    dimension_key: str
    group: str
    tie: str


#: Tables are named by their property in ``plans.estate.Estate``.
RELATIONSHIPS = {
    "license_employee": Relationship("licenses", "email", "master", "canonical_email", "department", "sam_account"),
    "license_sku": Relationship("licenses", "sku_id", "skus", "sku_id", "friendly_name", "sku_id"),
    "role_employee": Relationship("user_roles", "user_upn", "master", "canonical_email", "department", "sam_account"),
    "role_role": Relationship("user_roles", "role_id", "roles", "role_id", "role_name", "role_id"),
    "laptop_computer": Relationship("laptops", "asset_tag", "computers", "computer_name", "os", "computer_name"),
    "device_computer": Relationship("devices", "device_name", "computers", "computer_name", "os", "computer_name"),
    "problem_host": Relationship("problems", "host_technical", "hosts", "hostname", "host_group", "host_id"),
    "account_employee": Relationship("users", "email", "master", "canonical_email", "department", "sam_account"),
}


def slice_relationships(estate, filters: Mapping[str, str] | None = None) -> DataFrame:
    """Fact rows per relationship and group value: relationship, group_value, fact_count.

    ``filters`` maps a relationship to a condition on its dimension's columns, such as
    ``{"role_employee": "ad_enabled"}``; only facts whose match meets it are counted then.
    """
    filters = filters or {}
    parts = [slice_by_dimension(getattr(estate, r.fact), F.col(r.fact_key), getattr(estate, r.dimension), r.dimension_key,
                                [r.group], [r.tie], where=filters.get(name))
             .select(F.lit(name).alias("relationship"), F.col(r.group).alias("group_value"), "fact_count")
             for name, r in RELATIONSHIPS.items()]
    return reduce(DataFrame.unionByName, parts)
