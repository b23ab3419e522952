"""Deduplicated WARC archives of web pages: each payload is stored once, and duplicates become revisit records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.warc import read_warc, write_warc
from playledger.operators.joins import join_lookup
from playledger.sources.folders import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
PAGE_ID_HEADER = "Page-ID"

_HTTP_HEAD_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: str = UNKNOWN_DATE,
) -> None:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html``.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest id is the
    response and the rest are revisits. Rows tied for that id are all responses, and null ids rank lowest.
    Null html is written as an empty payload, and a null url as ``about:blank``.
    """
    df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest that WARC calls for has known collisions.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("pages"))
        .filter("pages > 1 and original_id is not null")
    )
    df = join_lookup(
        df,
        materialize(duplicates, "repeated-pages"),
        "content",
        "left",
        spread_by="page_id",
    )
    is_revisit = F.col("original_id").isNotNull() & ~F.col("original_id").eqNullSafe(
        F.col("page_id")
    )
    extra_headers = {
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(captured_at).alias("date"),
        "target_uri",
        F.when(is_revisit, _record_id("original_id")).alias("refers_to"),
        F.lit("application/http;msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.format_string(_HTTP_HEAD_TEMPLATE, F.length("payload")).alias("http_head"),
        "payload",
    )
    write_warc(records, output_dir)


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are computed from the stored payloads. For revisits only the header is read: size, digest and
    the ``refers_to`` page id come from the referenced response, and are null if that response is missing.
    """
    header_fields = {"page_id": PAGE_ID_HEADER}
    page_id = F.col("page_id").cast("long")
    responses = read_warc(
        spark,
        archive_dir,
        ["record_type", "record_id", "payload"],
        header_fields,
        "record_type = 'response'",
    )
    responses = responses.select(
        page_id,
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
    )
    responses = materialize(responses, "responses").withColumn(
        "payload_digest", _sha1_to_base32(F.col("payload_digest"))
    )
    revisits = read_warc(
        spark,
        archive_dir,
        ["record_type", "refers_to"],
        header_fields,
        "record_type = 'revisit'",
    )
    revisits = materialize(
        revisits.select(page_id, "record_type", F.col("refers_to").alias("record_id")),
        "revisits",
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = join_lookup(
        revisits, originals, "record_id", "left", spread_by="page_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and content hash, so that reruns write identical records."""
    digest = F.md5(F.concat_ws(":", F.hex("content"), page_id_col))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32. Every ten hex digits map to eight base32 characters."""
    groups = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
