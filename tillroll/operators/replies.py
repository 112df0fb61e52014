"""Parse an extractor's free-text replies into tickets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from tillroll.functions import ticket_json
from tillroll.functions.evaluation import evaluate_once
from tillroll.schemas import ticket_type


def parse_replies(replies: DataFrame, *paths: str) -> DataFrame:
    """Replace ``reply`` with its ``outcome``, its ``json_text`` and the ticket fields in ``paths``.

    JSON is extracted from the first ``{`` through the last ``}``, ignoring surrounding code fences
    and prose. The outcome is ``no_reply``, ``no_braces``, ``invalid`` (not exactly one strict JSON
    object), ``empty`` (no keys) or ``ok``. Ticket fields are null unless it is ``ok``.
    """
    json_text = col("json_text")
    parsed = col("_salvaged")
    is_valid = col("_intact")
    schema = ticket_type(paths)
    envelope = ticket_json.wrap_in_object(json_text, "ticket")
    parse_expr = ticket_json.parse_object(
        envelope, StructType().add("ticket", schema), strict=True
    )
    outcome = (
        when(col("reply").isNull(), "no_reply")
        .when(json_text.isNull(), "no_braces")
        .when(~is_valid, "invalid")
        .when(ticket_json.is_empty_object(json_text), "empty")
        .otherwise("ok")
    )
    fields = {field: when(is_valid, parsed["ticket"][field]) for field in schema.names}
    return (
        replies.withColumn(
            "json_text", ticket_json.extract_json_object_text(col("reply"))
        )
        .withColumn("_salvaged", evaluate_once(parse_expr))
        .withColumn(
            "_intact", ticket_json.is_well_formed(parsed, envelope, strict=True)
        )
        .withColumns(
            {"outcome": outcome, "json_text": when(is_valid, json_text), **fields}
        )
        .drop("reply", "_salvaged", "_intact")
    )


def with_status(uploads: DataFrame, *paths: str) -> DataFrame:
    """Parse uploads that have a ``rejection`` or a ``reply``, and add their ``status``.

    The status is the rejection if present, otherwise ``no_reply``, ``bad_reply`` or ``published``.
    """
    outcome = col("outcome")
    reply_status = when(outcome == "ok", "published").when(
        outcome == "no_reply", "no_reply"
    )
    status = coalesce("rejection", reply_status.otherwise("bad_reply"))
    return parse_replies(uploads, *paths).withColumn("status", status).drop("json_text")


def read_reply_log(reply_log: DataFrame, *paths: str) -> DataFrame:
    """Parse a reply log with :func:`parse_replies` and deduplicate it by ``upload_id``.

    Replies are parsed first so that only the required fields are shuffled. The result has a
    sort-merge join hint, because replies compress so well that file size underestimates data size.
    """
    return parse_replies(reply_log, *paths).dropDuplicates(["upload_id"]).hint("merge")


def recover_json(reply_log: DataFrame) -> DataFrame:
    """Return the verbatim JSON object from each upload's reply, or the reason there is none."""
    parsed = parse_replies(reply_log, "total").select(
        "upload_id", "outcome", "json_text"
    )
    return parsed.dropDuplicates(["upload_id"])


def user_tickets(uploads: DataFrame, reply_log: DataFrame, *paths: str) -> DataFrame:
    """Join uploads from known users to the ticket fields of their successfully parsed replies."""
    tickets = (
        parse_replies(reply_log, *paths)
        .filter("outcome = 'ok'")
        .dropDuplicates(["upload_id"])
    )
    return uploads.filter("user_id IS NOT NULL").join(
        tickets.hint("merge"), "upload_id"
    )
