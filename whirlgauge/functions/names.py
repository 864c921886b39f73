"""Parse metadata from recording names: `rig0002_3E` has unbalance level 3 and belongs to the evaluation set."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEVELOPMENT = "D"
EVALUATION = "E"
PURPOSES = (DEVELOPMENT, EVALUATION)


def recording_ends_with(*suffixes: str) -> Column:
    """Check whether `recording` ends with any suffix. Unlike a regex, this is pushed down and prunes row groups."""
    return F.expr(
        " OR ".join(f"endswith(recording, '{suffix}')" for suffix in suffixes)
    )


def label_columns() -> dict[str, Column]:
    """Parse `level`, `purpose` and `label` (0 if balanced, else 1) from `recording`; null if it does not match."""
    suffix = F.regexp_substr("recording", F.lit(r"[0-4][DE]\z"))
    level = F.substring(suffix, 1, 1).cast("int")
    return {
        "level": level,
        "purpose": F.substring(suffix, 2, 1),
        "label": (level > 0).cast("int"),
    }
