"""Report version history (SCD Type 2) and field-level changes. The feed can be heavily skewed by a disputed report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from crashlake.operators.ordered import lead, lag, scan_groups, sum_before
from crashlake.revisions.feed import (
    REVISION_ORDER,
    is_upsert,
    is_valid_revision,
    read_reports_and_feed,
)
from crashlake.schemas import RAW_COLUMNS
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse


def _raw_values_struct() -> Column:
    return struct(*RAW_COLUMNS)


def _revised_ids(feed: DataFrame) -> DataFrame:
    """Materialize the revised report IDs so Spark knows their size and avoids shuffling reports for a small feed."""
    return pin(feed.filter(is_valid_revision()).select("report_id").distinct())


def _state_transitions(
    reports: DataFrame, feed: DataFrame, revised_ids: DataFrame
) -> DataFrame:
    """Return the events for each revised report: its initial publication, if any, then its valid revisions.

    ``state`` and ``old_state`` hold the raw values after and before an event, and are null when the report
    does not exist. A publication has no revision ID or timestamp, so it sorts first. A redelivered
    revision sorts next to its original and is a no-op, so no extra shuffle is needed to deduplicate.
    """
    published = reports.join(revised_ids, "report_id", "left_semi").select(
        "report_id", _raw_values_struct().alias("state")
    )
    state = when(is_upsert(), _raw_values_struct()).alias("state")
    revisions = feed.filter(is_valid_revision()).select(
        "report_id", *REVISION_ORDER, state
    )
    events = revisions.unionByName(published, allowMissingColumns=True)
    return scan_groups(events, ["report_id"], REVISION_ORDER, old_state=lag("state"))


def report_versions(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per report version with its validity period. Only revised reports are sorted."""
    revised_ids = _revised_ids(feed)
    changes = _state_transitions(reports, feed, revised_ids).filter(
        ~col("state").eqNullSafe(col("old_state"))
    )
    report_exists = isnotnull("state")
    intervals = scan_groups(
        changes.drop("old_state"),
        ["report_id"],
        REVISION_ORDER,
        earlier_versions=sum_before(report_exists.cast("int")),
        valid_to=lead("revised_at"),
    )
    unrevised = reports.join(revised_ids, "report_id", "left_anti").select(
        "report_id", _raw_values_struct().alias("state")
    )
    versions = intervals.filter(report_exists).unionByName(
        unrevised, allowMissingColumns=True
    )
    return versions.select(
        "report_id",
        (zeroifnull("earlier_versions") + 1).cast("int").alias("version"),
        col("revised_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "state.*",
    )


def report_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every version of each report with its validity period."""
    versions = report_versions(*read_reports_and_feed(spark, data_dir))
    return Lakehouse.at(spark, out_dir).replace_table(
        "report_history", versions, "Every version of every report"
    )


def field_changes(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per raw field changed by each update. Inserts and deletes produce no rows."""
    updates = _state_transitions(reports, feed, _revised_ids(feed)).filter(
        isnotnull("state") & isnotnull("old_state")
    )
    fields = [
        struct(
            lit(name).alias("field"),
            col("old_state")[name].alias("old_value"),
            col("state")[name].alias("new_value"),
        )
        for name in RAW_COLUMNS
    ]
    exploded = updates.select("revision_id", "report_id", inline(array(fields)))
    changed = exploded.filter(~col("old_value").eqNullSafe(col("new_value")))
    return changed.select("revision_id", "field", "report_id", "old_value", "new_value")


def revision_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of the fields changed by each update, with old and new values."""
    return field_changes(*read_reports_and_feed(spark, data_dir))
