"""The masking policy: show a value to privileged roles, a fixed mask to the rest.

The role is a literal, so Catalyst folds the policy: for a masked role the
column becomes the constant mask and its data is not even read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see personal values unmasked.
PRIVILEGED_ROLES = ("ANALYST", "SYSADMIN", "SECURITYADMIN", "ACCOUNTADMIN")
# What every other role sees in place of the value, NULL included.
MASK = "****"


def role_allowed(role: str, allowed=PRIVILEGED_ROLES) -> bool:
    """Role names are identifiers and compare ignoring case."""
    return role is not None and role.upper() in {r.upper() for r in allowed}


def masked(value: Column | str, role: str | Column, allowed=PRIVILEGED_ROLES) -> Column:
    """The policy applied to one text column: ``CASE WHEN upper(role) IN (...)``.

    With a literal role the condition is constant and Catalyst folds the
    expression to the column itself or to the mask.
    """
    c = F.col(value) if isinstance(value, str) else value
    who = F.upper(role if isinstance(role, Column) else F.lit(role))
    return F.when(who.isin([r.upper() for r in allowed]), c).otherwise(F.lit(MASK))
