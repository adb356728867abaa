"""Raw text files of an existing landing zone, foldered like ``raw/fares-2023/route:LHR-CDG/Month=01``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from farelake.sources.bronze import DOCUMENT_SCHEMA

FILE_PATH = r"^raw/[^/]*-([0-9]{4})/route:([^/]+)/Month=([0-9]{2})/[^/]+\.json\z"
FILE_BODY = StructType([field for field in DOCUMENT_SCHEMA.fields if field.name in ("meta", "data", "errors")])


BLANKS = " \t\r\n"


def parse_files(files: DataFrame) -> DataFrame:
    """``files`` (path, body, ...) with ``year``, ``route`` and ``month`` from the path and ``data`` and ``errors`` from the text.

    ``status`` is ``bad_path``, ``empty``, ``unreadable`` or ``read``. ``reason`` says why a file can't be
    used: its ``path`` or its ``text`` can't be read, or the service's error title; it is null for a good one.

    A text must be one whole JSON object. It is parsed as the first of two elements of a list, the
    second of which holds the text's digest, so that cut texts and those with anything after the object fail.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.md5("body")
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"meta":{"links":{"self":"'), mark, F.lit('"}}}]')),
                         ArrayType(FILE_BODY), options)
    whole = (F.startswith(F.btrim("body", F.lit(BLANKS)), F.lit("{")) & (F.size("listed") == 2)
             & (F.get("listed", F.lit(1))["meta"]["links"]["self"] == mark))
    read = files.withColumn("listed", listed).withColumn("document", F.when(whole, F.get("listed", F.lit(0))))
    part = lambda k: F.regexp_extract("path", FILE_PATH, k)
    failure = F.get("document.errors", F.lit(0))["title"]
    status = (F.when(~F.col("path").rlike(FILE_PATH), "bad_path").when(F.coalesce(F.btrim("body", F.lit(BLANKS)), F.lit("")) == "", "empty")
              .when(F.col("document").isNull(), "unreadable").otherwise("read"))
    reason = (F.when(F.col("status") == "bad_path", "path").when(F.col("status") != "read", "text")
              .when(F.col("document.data").isNull() & F.col("document.errors").isNotNull(), F.coalesce(failure, F.lit("service error"))))
    return read.withColumn("status", status).select(
        *files.columns, part(1).try_cast("int").alias("year"), part(2).alias("route"), part(3).try_cast("int").alias("month"),
        "document.data", "status", reason.alias("reason"))
