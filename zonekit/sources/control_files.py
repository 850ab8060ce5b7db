"""Parse the policy and cleanup files that tenants upload to control folders.

A policy line takes one of these forms, with case-insensitive keywords::

    GRANT|REVOKE <permission> ON <table> [COLUMNS <c1>, <c2> | ROWS <predicate>] TO <user>
    LIST GRANT ON <table> [TO <user>]

A cleanup line has the form ``source/dataset``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import with_column_steps
from zonekit.functions import keys
from zonekit.functions.columns import applied, built_once, entry_id, first_match
from zonekit.lake import Lake
from zonekit.sources.objects import OBJECT_ID, route

COMMAND_ORDER = ["uploaded_at", "upload_id", "line_no"]
CONTROL_ROUTES = (keys.ROUTE_ACCESS_CONTROL, keys.ROUTE_PURGE)
FORWARDED_TABLE = "forwarded_control_files"
UPLOAD_KEY = [*OBJECT_ID, "uploaded_at"]

_COMMAND_PATTERN = (
    r"(?is)\A(?:(?:GRANT|REVOKE) [^ ]+ ON [^ ]+(?: COLUMNS [, ]*+.+| ROWS .+)? TO [^ ]+"
    r"|LIST GRANT ON [^ ]+(?: TO [^ ]+)?)\z"
)
_VERB_PATTERN = r"(?i)\A(?:GRANT|REVOKE|LIST)(?: |\z)"


def control_files(lake: Lake, *, spread: bool = False) -> DataFrame:
    """Return the recorded uploads plus any unrecorded uploads forwarded by ingestion."""
    recorded_df = lake.read("control_files", spread=spread)
    forwarded_table = lake.table(FORWARDED_TABLE)
    if not forwarded_table.exists:
        return recorded_df
    return recorded_df.unionByName(
        forwarded_table.read().join(recorded_df, UPLOAD_KEY, "left_anti")
    )


def deduplicate_uploads(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Drop forwarded uploads that are already recorded in ``control_files``."""
    is_forwarded = F.col("upload_id") == entry_id(*UPLOAD_KEY)
    unrecorded_df = uploads.filter(is_forwarded).join(
        lake.read("control_files"), UPLOAD_KEY, "left_anti"
    )
    return uploads.filter(~is_forwarded).unionByName(unrecorded_df)


def as_uploads(objects: DataFrame) -> DataFrame:
    """Filter objects to policy and cleanup files and map them to the ``control_files`` schema."""
    return objects.filter(applied(route, "object_key").isin(*CONTROL_ROUTES)).select(
        entry_id(*OBJECT_ID, "modified_at").alias("upload_id"),
        *OBJECT_ID,
        F.col("modified_at").alias("uploaded_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def _explode_lines(uploads: DataFrame, file_route: str) -> DataFrame:
    return (
        uploads.filter(applied(route, "object_key") == file_route)
        .select("*", F.posexplode(F.split("body", r"\r?\n")).alias("_at", "line"))
        .withColumns(
            {"line_no": F.col("_at") + 1, "tenant": keys.tenant(F.col("bucket"))}
        )
        .filter(_trim_whitespace(F.col("line")) != "")
        .drop("body", "_at")
    )


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t"))


def parse_policy_lines(uploads: DataFrame) -> DataFrame:
    """Parse each non-blank policy line into a row with a ``status`` and the command's fields.

    ``targets`` holds the distinct columns, the row predicate, or a single empty string for table
    scope. Command fields are null for lines that aren't valid commands.
    """
    return with_column_steps(
        _explode_lines(uploads, keys.ROUTE_ACCESS_CONTROL), _command_parsing_steps()
    )


@built_once
def _command_parsing_steps() -> list[dict[str, Column]]:
    text, tokens = F.col("_text"), F.col("_words")
    status = first_match(
        [
            (text.rlike(_COMMAND_PATTERN), "ok"),
            (text.rlike(_VERB_PATTERN), "malformed"),
        ],
        "unknown_verb",
    )
    verb = F.upper(F.get(tokens, 0))
    token_count = F.size(tokens)
    is_grant_or_revoke = verb != "LIST"
    scope = first_match(
        [
            (token_count == 6, "table"),
            (F.upper(F.get(tokens, 4)) == "COLUMNS", "column"),
        ],
        "rows",
    )
    clause = F.array_join(
        F.slice(tokens, 6, F.greatest(token_count - 7, F.lit(0))), " "
    )
    columns = F.array_distinct(F.array_remove(F.split(clause, "[, ]"), ""))
    targets = F.when(scope == "column", columns).otherwise(F.array(clause))
    return [
        {
            "_text": F.regexp_replace(
                _trim_whitespace(F.col("line")), r"[ \t]{2,}|\t", " "
            )
        },
        {"status": status},
        {"_words": F.when(F.col("status") == "ok", F.split(text, " "))},
        {
            "verb": verb,
            "permission": F.when(is_grant_or_revoke, F.upper(F.get(tokens, 1))),
            "table_name": F.get(tokens, 3),
            "user_name": F.when(token_count > 4, F.get(tokens, token_count - 1)),
            "scope": F.when(is_grant_or_revoke, scope),
            "targets": F.when(is_grant_or_revoke, targets),
        },
    ]


def parse_cleanup_lines(uploads: DataFrame) -> DataFrame:
    """Parse each non-blank cleanup line into a row with its ``location``, or null if malformed.

    A cleanup file can only reference datasets in its own bucket.
    """
    path = _trim_whitespace(F.col("line"))
    location = F.when(path.rlike(r"\A[^/]+/[^/]"), keys.location(F.col("bucket"), path))
    return _explode_lines(uploads, keys.ROUTE_PURGE).withColumn("location", location)
