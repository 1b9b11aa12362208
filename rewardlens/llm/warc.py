"""Web archives: write captures as WARC records and assemble them again.

A capture is three records: the request, the response and metadata.  The request and
the metadata name the response as concurrent.  Of captures with equal payloads, one
keeps the payload; the others are revisits that refer to it.

Archives are read record by record: Spark splits the files at the version that opens each
record.  A payload that itself holds those characters is written in base64 and a URL with
one of them percent-encoded, so a split never falls inside a record written here.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.storage import stored

_END = "\r\n\r\n"
_VERSION = "WARC/1."      # then 0 or 1 and a line break
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base32."""
    digest = F.sha1(payload.cast("binary"))
    quarters = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*quarters), _HEX32, _BASE32)


def _record_id(kind: str, *parts: Column) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, block: Column, **headers: Column | None) -> Column:
    """One record; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in headers.items() if value is not None]
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.lit(f"{_VERSION}1\r\nWARC-Type: "), kind, F.lit("\r\n"), F.concat_ws("\r\n", *lines),
                    F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)


def write_archive(pages: DataFrame, folder: str, captured: datetime | None = None) -> None:
    """Write ``page_id, url, html`` as compressed archives.

    Of pages with equal html, the one with the largest id (then url) is the response.  Null
    html counts as empty; a null url is left out; a null id sorts below all others.
    Repeated rows are written each.
    """
    date = F.lit((captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    rows = pages.select("page_id", F.replace(F.regexp_replace("url", r"[\r\n]", ""), F.lit(_VERSION), F.lit("%57ARC/1.")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    keeper = stored(rows.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("keeper")), "payloads").withColumnRenamed("digest", "same")
    rows = rows.join(keeper, F.col("digest") == F.col("same"))

    fresh = F.struct("page_id", "url").eqNullSafe(F.col("keeper"))
    own = [F.col("page_id"), F.col("url"), F.col("digest")]
    response = _record_id("response", *own)
    common = {"WARC_Target_URI": F.col("url"), "WARC_Date": date}
    quoted = F.contains(F.col("html"), F.lit(_VERSION))
    body = F.concat(F.when(quoted, F.lit("Content-Transfer-Encoding: base64\r\n")).otherwise(F.lit("")), F.lit("\r\n"),
                    F.when(quoted, F.base64(F.col("html").cast("binary"))).otherwise(F.col("html")))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), F.when(fresh, body).otherwise(F.lit("\r\n")))
    records = F.concat_ws(
        _END,
        _record("request", F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{_END}")),
                WARC_Record_ID=_record_id("request", *own), WARC_Concurrent_To=response,
                Content_Type=F.lit("application/http; msgtype=request"), **common),
        _record(F.when(fresh, "response").otherwise("revisit"), block, WARC_Record_ID=response,
                WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                WARC_Profile=F.when(~fresh, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                WARC_Refers_To=F.when(~fresh, _record_id("response", F.col("keeper.page_id"), F.col("keeper.url"), F.col("digest"))),
                Content_Type=F.lit("application/http; msgtype=response"), **common),
        _record("metadata", F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
                WARC_Record_ID=_record_id("metadata", *own), WARC_Concurrent_To=response,
                Content_Type=F.lit("application/warc-fields"), **common))
    rows.select(records).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives: ``type, record_id, concurrent_to, refers_to, uri, date, digest, block``.

    Reads WARC 1.0 and 1.1.  In archives of other writers, a block that holds ``WARC/1.``
    itself is cut there; it is then shorter than its record says.
    """
    raw = spark.read.option("lineSep", _VERSION).text(folder).where(F.substring("value", 1, 3).isin("0\r\n", "1\r\n"))
    split = raw.withColumn("head", F.substring_index("value", _END, 1))

    def header(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1)
        return F.when(found != "", found)

    # the line breaks that end a record are not part of its block
    rest = F.substring(F.col("value"), F.length("head") + len(_END) + 1, F.length("value"))
    block = F.substring(rest, F.lit(1), F.length(rest) - (F.octet_length(rest) - header("Content-Length").cast("int")))
    return split.select(header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("record_id"),
                        header("WARC-Concurrent-To").alias("concurrent_to"), header("WARC-Refers-To").alias("refers_to"),
                        header("WARC-Target-URI").alias("uri"), header("WARC-Date").alias("date"),
                        header("WARC-Payload-Digest").alias("digest"), block.alias("block"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``request, response, metadata``.

    Records meet through the identifier of the response or revisit that they name as
    concurrent.  A capture without a request or metadata has null there.  Repeated
    responses are captures each.
    """
    named = records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
    parts = named.groupBy("concurrent_to").agg(
        *[F.max(F.when(F.col("type") == kind, F.struct("record_id", "uri", "date", "block"))).alias(kind) for kind in ("request", "metadata")])
    main = records.where(F.col("type").isin("response", "revisit"))
    block, start = F.col("block"), F.length(F.substring_index("block", _END, 1)) + len(_END) + 1
    coded = F.contains(F.substring_index("block", _END, 1), F.lit("Content-Transfer-Encoding: base64"))
    payload = F.substring(block, start, F.length(block))
    payload = F.when(coded, F.unbase64(payload).cast("string")).otherwise(payload)
    main = main.select("type", "record_id", "refers_to", "uri", "date", "digest", payload.alias("payload"),
                       F.octet_length(payload).cast("long").alias("payload_bytes"), payload_digest(payload).alias("payload_digest"))
    joined = main.join(parts.withColumnRenamed("concurrent_to", "main_id"), F.col("record_id") == F.col("main_id"), "left")
    return joined.select("request", F.struct(*main.columns).alias("response"), "metadata")


def capture_digests(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to``, with revisits resolved to their response."""
    page = F.regexp_extract("metadata.block", r"page-id: (-?\d+)", 1)
    rows = stored(captures.select(
        F.when(page != "", page.cast("long")).alias("page_id"), F.col("response.type").alias("record_type"),
        F.col("response.record_id").alias("record_id"), F.col("response.refers_to").alias("target"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest")), "captures")
    fresh = rows.where("record_type = 'response'")
    kept = fresh.select(F.col("record_id").alias("kept_id"), F.col("page_id").alias("refers_to"),
                        F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest")).dropDuplicates(["kept_id"])
    again = rows.where("record_type = 'revisit'").join(kept, F.col("target") == F.col("kept_id"), "left")
    return (fresh.select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to"))
            .union(again.select("page_id", F.col("bytes"), F.col("digest"), "record_type", "refers_to")))
