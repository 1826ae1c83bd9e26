"""Capture files: keep the JSON lines, parse envelopes, quarantine the rest.

Capture files are written by a streaming client: a few log lines, then one
JSON status envelope per line, with blank, cut-off and notice lines mixed in.
The input is a table of lines ``(file_name, line_no, line)``; a folder of raw
text files can be turned into one with :func:`read_capture_folder`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.functions.timeparts import parse_status_time
from spreadlens.schemas import envelope_type


def read_capture_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read raw capture text files into ``(file_name, line_no, line)`` rows.

    Line numbers are 1-based within each file. Files are split by Spark as
    usual; numbering uses the row position within a file, computed with a
    window per file, which is cheap because capture files hold one hour each.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("_o")
    )
    w = Window.partitionBy("file_name").orderBy("_o")
    return raw.select("file_name", F.row_number().over(w).cast("long").alias("line_no"), "line")


def capture_clean(lines: DataFrame, *others: str) -> DataFrame:
    """Keep lines whose first character is ``{``, with any ``others`` of their columns; nothing is trimmed or parsed."""
    return lines.where(F.startswith(F.col("line"), F.lit("{"))).select("file_name", "line_no", "line", *others)


def write_capture_text(kept: DataFrame, path: str) -> None:
    """Write kept lines as JSON-lines text, one folder per input file, in line order.

    Range partitioning on (file_name, line_no) keeps a large file spread over
    several tasks whose part files, taken in name order, follow line order.
    """
    spark = kept.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        kept.repartitionByRange(n, "file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write
        .partitionBy("file_name")
        .text(path)
    )


_CORRUPT = "_corrupt_record"


def _parsed(lines: DataFrame, quote_levels: int) -> DataFrame:
    """Lines with their parsed envelope ``env``, each line parsed exactly once.

    The parse is produced by a generator over a one-element array: filters on
    the parsed value then stay above it, instead of being pushed below the
    projection with the parser copied into them (which would parse twice).
    """
    schema = envelope_type(quote_levels).add(_CORRUPT, "string")
    env = F.from_json(F.col("line"), schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    return lines.select("file_name", "line_no", "line", F.inline(F.array(F.struct(env.alias("env")))))


#: Quotes in a line up to which it isn't worth a look whether the line is whole.
USUAL_LEVELS = 2


def quote_levels_in(lines: DataFrame) -> int:
    """How many levels of quoted statuses a schema needs so that no line's chain is cut.

    The key cannot occur inside a JSON string, where its quotes would be escaped, so a line's
    count of it is at least the depth of its chain. Lines that aren't one whole JSON object with
    an id are rejected later, so however many such keys a broken line has, they don't count.
    """
    count = F.regexp_count("line", F.lit(r'"quoted_status"\s*:\s*\{'))
    whole = F.try_variant_get(F.try_parse_json("line"), "$.id", "long").isNotNull()
    return lines.agg(F.max(F.when(count <= USUAL_LEVELS, count).when(whole, count))).first()[0] or 1


def _reason(env: Column) -> Column:
    """Why a line is rejected, or null when it is accepted.

    Besides the full parse, a shallow one of every line tells whether anything follows its object. Only lines
    that the parser flags (syntax errors or a value of the wrong type somewhere) are looked at once
    more, to tell a broken object from a well-formed one with one bad field.
    """
    line = F.col("line")
    flagged = env[_CORRUPT].isNotNull()
    # As an array's only element the line must be one whole object, with nothing after it.
    alone = F.coalesce(F.size(F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<id: string>>")) == 1, F.lit(False))
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(line)).startswith("OBJECT"), F.lit(False))
    return (
        F.when(env.isNull(), F.lit("malformed_json"))
        .when(flagged & ~is_object, F.lit("malformed_json"))
        .when(~alone, F.lit("malformed_json"))
        .when(env["id"].isNotNull(), F.lit(None).cast("string"))
        .when(F.get_json_object(line, "$.id").isNull(), F.lit("missing_id"))
        .otherwise(F.lit("non_integer_id"))
    )


def raw_load(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse kept lines into envelopes under a fixed nested schema.

    Returns ``(envelopes, rejects)``. An envelope row has the line key, the
    nested status ``env`` and the flat columns ``envelope_id``, ``arrival_ms``,
    ``created_at``, ``user_id``, ``is_retweet``, ``has_quote``, ``reply_to``.
    Rejects carry ``file_name, line_no, line, reason``; accepted plus rejected
    rows are exactly the kept lines.
    """
    parsed = _parsed(kept, quote_levels_in(kept)).withColumn("reason", _reason(F.col("env")))
    accepted = parsed.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        F.col("env.id").alias("envelope_id"),
        F.col("env.timestamp_ms").try_cast("long").alias("arrival_ms"),
        parse_status_time(F.col("env.created_at")).alias("created_at"),
        F.col("env.user.id").alias("user_id"),
        F.col("env.retweeted_status").isNotNull().alias("is_retweet"),
        F.col("env.quoted_status").isNotNull().alias("has_quote"),
        F.col("env.in_reply_to_status_id").alias("reply_to"),
        F.col("env").dropFields(_CORRUPT).alias("env"),
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejects


RAW_LOAD_COLUMNS = [
    "file_name",
    "line_no",
    "envelope_id",
    "arrival_ms",
    "created_at",
    "user_id",
    "is_retweet",
    "has_quote",
    "reply_to",
]
