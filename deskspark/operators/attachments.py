"""Admission, naming and listing of uploaded attachment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskspark.functions import columns as C

# Declared MIME types accepted by the upload endpoint (compared exactly, case matters):
# JPEG, PNG, GIF, PDF, DOC, DOCX, XLS, XLSX, plain text and CSV.
ALLOWED_MIME_TYPES = [
    "image/jpeg",
    "image/png",
    "image/gif",
    "application/pdf",
    "application/msword",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "text/plain",
    "text/csv",
]

MAX_FILE_BYTES = 10 * 1024 * 1024  # 10 MiB per file
MAX_FILES_PER_REQUEST = 10


def attachment_inventory(stored_files: DataFrame) -> DataFrame:
    """Stored files with size in bytes, size in KB to one decimal and modification time."""
    return stored_files.select(
        "filename", "size", F.round(F.col("size") / F.lit(1024.0), 1).alias("size_kb"), "modified_at"
    )


def screen_attachments(uploads: DataFrame) -> DataFrame:
    """Admit or refuse each upload; one refused file fails its whole request.

    Reasons, first match: more than ten files in the request, undeclared type, over
    10 MiB, or another file of the request refused. Per-request facts come from one
    aggregate joined back, so a request with many files is still a partial aggregate.
    """
    files = uploads.dropDuplicates(["seq"])
    own = (
        F.when(~F.col("mimetype").isin(*ALLOWED_MIME_TYPES) | F.col("mimetype").isNull(), "type")
        .when(F.col("size") > F.lit(MAX_FILE_BYTES), "size")
    )
    staged = files.withColumn("_own", own)
    per_request = staged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_files"), C.count_where(F.col("_own").isNotNull()).alias("_bad")
    )
    j = staged.join(per_request, "request_id", "inner")
    reason = (
        F.when(F.col("_files") > F.lit(MAX_FILES_PER_REQUEST), "count")
        .when(F.col("_own").isNotNull(), F.col("_own"))
        .when(F.col("_bad") > 0, "request")
    )
    return j.select("seq", "request_id", reason.isNull().alias("admitted"), reason.alias("reason"))


def attachment_manifest(uploads: DataFrame, field: str = "files") -> DataFrame:
    """Admitted uploads as stored: generated file name, path and the declared facts.

    The name is ``{field}-{epoch ms}-{n}{ext}``; ``n`` is taken from the upload's seq
    (modulo 1e9) instead of a random draw, which keeps names unique per millisecond and
    re-runs reproducible. ``ext`` is the original name's last extension with its dot.
    """
    if field not in ("files", "file"):
        raise ValueError("field must be 'files' or 'file'")
    admitted = screen_attachments(uploads).filter("admitted").select("seq")
    files = uploads.dropDuplicates(["seq"]).join(admitted, "seq", "left_semi")
    # Last extension of the base name; a leading dot (".profile") is not an extension.
    ext = F.regexp_extract("originalname", r"[^/](\.[^./]*)$", 1)
    name = F.concat(
        F.lit(field + "-"),
        C.epoch_millis("uploaded_at").cast("string"),
        F.lit("-"),
        F.pmod(F.col("seq"), F.lit(1_000_000_000)).cast("string"),
        ext,
    )
    return files.select(
        "seq", name.alias("filename"), F.concat(F.lit("/uploads/"), name).alias("path"), "originalname", "mimetype",
        "size", "uploaded_by", "uploaded_at",
    )
