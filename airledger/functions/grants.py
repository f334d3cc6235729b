"""Inspect and build the ACL grants of objects in a bucket listing."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The AllUsers (public) grantee. The URI's host varies between object stores, but its path does not.
ALL_USERS_PATH = "/groups/global/AllUsers"
ALL_USERS_URI = "http://acs.amazonaws.com/groups/global/AllUsers"


class Grant(NamedTuple):
    """An ACL entry: one grantee's permission on an object."""

    type: str | None
    uri: str | None
    permission: str | None


OWNER_FULL_CONTROL = Grant("CanonicalUser", None, "FULL_CONTROL")
PUBLIC_READ = Grant("Group", ALL_USERS_URI, "READ")


def has_public_read(grants: list[Grant]) -> bool:
    """Apply the ``is_public`` check to a single object's grants in plain Python."""
    public_permissions = (
        grant.permission
        for grant in grants
        if (grant.uri or "").endswith(ALL_USERS_PATH)
    )
    return next(public_permissions, None) == "READ"


def is_public(grants: Column) -> Column:
    """Return whether the first AllUsers grant is exactly ``READ``. Never null."""
    return F.get(F.filter(grants, _is_all_users_grant), 0)["permission"].eqNullSafe(
        "READ"
    )


def public_grants() -> Column:
    """Return the ACL for objects written or repaired as public: owner full control, public read."""
    return F.array(_grant_struct(*OWNER_FULL_CONTROL), _grant_struct(*PUBLIC_READ))


def _is_all_users_grant(grant: Column) -> Column:
    return grant["uri"].endswith(ALL_USERS_PATH)


def _grant_struct(grantee_type: str, uri: str | None, permission: str) -> Column:
    return F.struct(
        F.lit(grantee_type).alias("type"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(permission).alias("permission"),
    )
