"""Partition directory naming for stored tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_NAME_PATTERN = r"\A[a-z]([a-z0-9._-]{0,62}[a-z0-9])?\z"


def folder_name(name: Column) -> Column:
    """Return a directory name for an address or topic that is safe on any file system.

    Simple lowercase names are unchanged. Others (empty, long, or containing uppercase letters,
    slashes or accents) are sanitized and given a hash suffix so that similar names do not collide.
    """
    sanitized = F.regexp_replace(F.substring(name, 1, 40), "[^A-Za-z0-9.-]", "_")
    digest = F.substring(F.sha2(name, 256), 1, 16)
    return F.when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(
        F.concat_ws("~", sanitized, digest)
    )
