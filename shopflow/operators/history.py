"""Every version of each dimension row with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import materialize

CHANGE_COLUMNS = ["source", "table", "id", "change_seq", "op", "valid_from", "data"]
ROW_KEY = ["source", "table", "id"]
# One window task covers at most this span of change numbers of a row, however often the row changes.
CHANGE_RUN = 100_000


def dimension_versions(changes: DataFrame) -> DataFrame:
    """Adds ``valid_to`` and ``is_current`` to changes with ``CHANGE_COLUMNS``, in order of change number.

    A change holds until the next one of the same row. Deletes stay in the
    result, marked 'D', as they end the version before them; leave them out
    when reading versions. The result can be passed in again together with
    late changes, which corrects the times of the versions around them.
    Repeated changes count once. ``source`` names the database, as change
    numbers order the changes of one database only.
    """
    one_each = changes.select(CHANGE_COLUMNS).dropDuplicates(["source", "change_seq"])
    rows = materialize(one_each.withColumn("_run", F.floor(F.col("change_seq") / CHANGE_RUN)), "dimension_changes")
    change = F.struct("change_seq", "valid_from")
    later_runs = Window.partitionBy(*ROW_KEY).orderBy("_run")
    runs = rows.groupBy(*ROW_KEY, "_run").agg(F.min(change).alias("_first")).select(
        *ROW_KEY, "_run", F.lead("_first").over(later_runs).alias("_next_run"))
    inside = Window.partitionBy(*ROW_KEY, "_run").orderBy("change_seq")
    following = F.coalesce("_next", "_next_run")
    return rows.withColumn("_next", F.lead(change).over(inside)).join(runs, [*ROW_KEY, "_run"]).select(
        *CHANGE_COLUMNS, following["valid_from"].alias("valid_to"), following.isNull().alias("is_current"))
