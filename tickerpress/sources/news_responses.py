"""Parse raw responses from the headline search service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.times import parse_utc_timestamp
from tickerpress.operators.ordering import number_rows

HEADLINE_KEY = ("response_id", "position")
HEADLINE_FIELDS = (
    "lang",
    "published_at",
    "source_name",
    "author",
    "title",
    "description",
    "content",
)

# Payloads are wrapped in an envelope because Spark ignores trailing content after a top-level JSON value. Array
# elements are first parsed as strings so that one malformed element does not invalidate the others.
_ENVELOPE_SCHEMA = (
    "body array<struct<articles: array<string>>>, closed boolean, malformed string"
)
_HEADLINE_SCHEMA = "source struct<name: string>, author string, title string, description string, content string, publishedAt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_headlines(responses: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Explode successful responses into one row per headline, with its ``position``. Supports streaming DataFrames.

    With ``keep_failed``, each failed response also yields one row, with the reason in ``failure``.
    """
    wrapped = F.concat(F.lit('{"body":['), "payload", F.lit('],"closed":true}'))
    is_well_formed = (
        F.col("envelope.closed")
        & F.col("envelope.malformed").isNull()
        & (F.size("envelope.body") == 1)
    )
    articles = F.get("envelope.body", 0)["articles"]
    failure_reason = (
        F.when(~F.col("status_code").eqNullSafe(200), "status is not 200")
        .when(~is_well_formed.eqNullSafe(True), "malformed payload")
        .when(articles.isNull(), "no articles list")
    )
    elements = F.when(F.col("failure").isNull(), articles).otherwise(
        F.lit([None]) if keep_failed else None
    )
    return (
        responses.withColumn(
            "envelope", F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("failure", failure_reason)
        .select(
            "response_id",
            "lang",
            "failure",
            F.posexplode(elements).alias("position", "element"),
        )
        .withColumn("headline", F.from_json("element", _HEADLINE_SCHEMA))
        .select(
            *HEADLINE_KEY,
            "failure",
            "lang",
            parse_utc_timestamp("headline.publishedAt").alias("published_at"),
            F.col("headline.source.name").alias("source_name"),
            *(
                f"headline.{name}"
                for name in ("author", "title", "description", "content")
            ),
        )
    )


def dedup_headlines(
    headlines: DataFrame, columns: Sequence[str] = HEADLINE_FIELDS
) -> DataFrame:
    """Deduplicate headlines from repeated responses, shuffling only the key and ``columns``."""
    return headlines.select(*HEADLINE_KEY, *columns).dropDuplicates(list(HEADLINE_KEY))


def number_headlines(
    headlines: DataFrame, columns: Sequence[str] = HEADLINE_FIELDS
) -> DataFrame:
    """Apply :func:`dedup_headlines` and assign a ``document_id`` in arrival order, with failures last."""
    deduplicated = dedup_headlines(
        headlines, list(dict.fromkeys([*columns, "failure"]))
    )
    numbered = number_rows(
        deduplicated, [F.col("failure").isNotNull(), *HEADLINE_KEY], "document_id"
    )
    return numbered.select("document_id", "response_id", *columns)


def ingest_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse responses in one pass, returning numbered headlines and failed responses with their language and reason."""
    rows = number_headlines(
        parse_headlines(responses, keep_failed=True), [*HEADLINE_FIELDS, "failure"]
    )
    failed = rows.select(
        "response_id", "lang", F.col("failure").alias("reason")
    ).dropna(subset="reason")
    return rows.where(F.col("failure").isNull()).drop("failure"), failed
