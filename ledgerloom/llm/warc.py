"""A content-addressed web archive: headers and payloads are stored apart.

An archive is a folder of two Parquet tables. ``payloads`` has the bytes of each
distinct payload once, under its SHA-256 digest; ``headers`` has the exact header
block of each WARC record and the digest of its payload. A join gives the original
records back, and every payload read is held against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored with each record's own response, as repeats among them mean little.
REVISIT_BYTES = 1000
_BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:page:"


def _one_line(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), "[\\r\\n]+", " ")


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page to a new archive in ``folder``, which must not exist.

    Of the pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest id is a response and the others are revisits that refer to it. A null
    payload is an empty one, and a null url an empty header value. Pages without an id
    are responses; rows that share an id have equal types. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("address"))
    store = rows.groupBy("address").agg(F.first("payload").alias("payload"))
    store.write.parquet(f"{folder}/payloads")

    light = rows.select("page_id", "url", "address", F.octet_length("payload").cast("long").alias("n"), F.sha1("payload").alias("sha1"))
    repeated = light.where(F.col("n") >= REVISIT_BYTES).groupBy("address").agg(F.max("page_id").alias("holder"), F.count("*").alias("times"))
    rows = light.join(repeated.where("times > 1 and holder is not null").drop("times"), "address", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("holder"), F.lit(False))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", _one_line(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_URN}"), F.col("holder").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("n").cast("string"))),
    ]
    lines = F.concat_ws(_BREAK, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    rows.select(F.concat(lines, F.lit(_BREAK * 2)).alias("header"), "address").write.parquet(f"{folder}/headers")


def header_value(header: Column, name: str) -> Column:
    """A field of a record's header block; null if it has none."""
    found = F.regexp_extract(header, f"\\r\\n{name}: ([^\\r\\n]*)\\r\\n", 1)
    return F.when(F.contains(header, F.lit(f"{_BREAK}{name}: ")), found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``header, payload`` of every record, revisits with the payload that they refer to.

    Fails if a payload doesn't have the digest under which it is stored.
    """
    broken = F.raise_error(F.concat(F.lit("payload doesn't match its digest: "), F.col("address")))
    store = spark.read.parquet(f"{folder}/payloads").withColumn(
        "payload", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(broken.cast("binary")))
    return spark.read.parquet(f"{folder}/headers").join(store, "address").select("header", "payload")


def as_warc(records: DataFrame) -> DataFrame:
    """Each record as it stands in a WARC file: ``record``, to be written as text with a line end of two CR LF pairs."""
    own = F.when(header_value(F.col("header"), "WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return records.select(F.concat(F.encode("header", "UTF-8"), own).cast("string").alias("record"))


def record_table(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of records read from an archive."""
    def number(name: str) -> Column:
        return F.regexp_extract(header_value(F.col("header"), name), "(-?\\d+)>$", 1).try_cast("long")

    return records.select(
        number("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), header_value(F.col("header"), "WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"))
