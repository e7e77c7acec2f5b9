"""Secrets in every version of every text, each distinct text scanned once per rule.

A text is known by the hash of its content, its blob. A ledger, one Parquet table that only
grows, says which rules in which version have read a blob and what they found. A scan reads
just the pairs of blob and rule that the ledger lacks, whatever the number of paths and
versions that hold the blob, and joins the findings back to all of them. A new version of one
rule makes only that rule read the old blobs again. The ledger keeps places, never secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text
from deskspark.session import new_output_dir

# So many blobs at most are sent to every task, to pick their texts; 32 bytes each.
SENT_BLOBS = 500_000
# Findings are repeated this often for the join, so that the paths of one blob spread.
SPREAD = 16

FOUND = "array<struct<kind: string, start: bigint, end: bigint>>"
_LEDGER = f"blob binary, rules array<string>, found {FOUND}"


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Change ``version`` with any other field. Patterns read UTF-8 bytes and never match a zero
    byte, which stands between texts.
    """

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule(
        "assign",
        # A class of first letters lets the search skip most of a text.
        rb"[aApPsStT](?i:(?<=p)assword|(?<=p)asswd|(?<=s)ecret|(?<=t)oken|(?<=a)pi_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=1, least=12,
    ),
    Rule("access", rb"AKIA[A-Z0-9]+", least=18),
    Rule("hex", rb"[0-9a-f]{16,}"),
    # A key in PEM form, to its end line if it has one.
    Rule("private_key", rb"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s:,-]*?-----END (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----)?"),
    Rule("signed_token", rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    # Tokens that services mark by a prefix of their own.
    Rule("service_token", rb"(?:gh[opsru]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}"),
    Rule("url_password", rb"://[^\x00-\x20/:@]{1,100}:[^\x00-\x20/@]{3,100}@"),
)


def find_secrets(column: pa.Array, rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every match, in characters of its text."""
    texts = [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]
    joined = b"\0".join(texts)
    spans = [m.span() for m in re.finditer(rule.pattern, joined) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    start, end = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    first = np.cumsum([0, *[len(t) + 1 for t in texts]])
    row = np.searchsorted(first, start, side="right") - 1
    if not len(row):
        return row, start, end
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(joined, dtype=np.uint8) & 0xC0 != 0x80)])
    base = characters[first[row]]
    return row, characters[start] - base, characters[end] - base


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Columns blob, text, todo (bit i: rule i) -> ledger rows."""
    def scanned(batch: pa.RecordBatch) -> pa.RecordBatch:
        todo = batch.column("todo").to_numpy(zero_copy_only=False)
        found: list[list[dict]] = [[] for _ in todo]
        for i, rule in enumerate(rules):
            rows = np.flatnonzero(todo >> i & 1)
            if len(rows):
                column = batch.column("text")
                hits = find_secrets(column if len(rows) == len(todo) else column.take(pa.array(rows)), rule)
                for row, start, end in zip(*(x.tolist() for x in hits)):
                    found[rows[row]].append({"kind": rule.kind, "start": start, "end": end})
        names = {int(t): [r.key for i, r in enumerate(rules) if t >> i & 1] for t in np.unique(todo)}
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [batch.column("blob"), pa.array([names[t] for t in todo.tolist()], pa.list_(pa.string())), pa.array(found, kind)],
            names=["blob", "rules", "found"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                yield scanned(batch)

    return blobs.select("blob", "text", "todo").mapInArrow(run, _LEDGER)


def _todo(seen: Column, rules: tuple[Rule, ...]) -> Column:
    bits = [F.when(F.array_contains(seen, r.key), 0).otherwise(1 << i) for i, r in enumerate(rules)]
    return reduce(lambda a, b: a + b, bits).cast("bigint")


def _with_blob(versions: DataFrame, keys: list[str]) -> DataFrame:
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return versions.select(*keys, F.unhex(F.sha2(content, 256)).alias("blob"), content.alias("text"))


def open_ledger(spark, path: str) -> DataFrame | None:
    """The ledger under ``path``, or None if nothing was written there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(_LEDGER).parquet(path)


def update_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger under ``path`` lacks for the texts of ``versions``, append it, and
    return the ledger. A run that is cut off appends nothing; the next one scans it again."""
    spark = versions.sparkSession
    blobs, ledger = _with_blob(versions, []), open_ledger(spark, path)
    if ledger is None:
        new = blobs.groupBy("blob").agg(F.first("text").alias("text")).withColumn("todo", F.lit((1 << len(rules)) - 1).cast("bigint"))
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        todo = blobs.select("blob").distinct().join(seen, "blob", "left")
        todo = todo.select("blob", _todo(F.coalesce("seen", F.array().cast("array<string>")), rules).alias("todo")).filter("todo > 0")
        # Few new blobs are the rule: then only their texts leave their place.
        if todo.limit(SENT_BLOBS + 1).count() <= SENT_BLOBS:
            blobs = blobs.join(F.broadcast(todo.select("blob")), "blob", "left_semi")
        new = blobs.groupBy("blob").agg(F.first("text").alias("text")).join(todo, "blob")
    _scan(new, rules).write.mode("append").parquet(path)
    return spark.read.schema(_LEDGER).parquet(path)


def scan_versions(versions: DataFrame, keys: list[str], ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` (``keys``, text): its keys, blob (SHA-256 of the text) and the
    secrets ``found`` in it (kind, start, end; characters, end exclusive), by start and then in
    the order of ``rules``.

    ``keys`` name the path and version of a text; they may repeat or be null, and each row
    gets one. Null texts count as empty and hold nothing. ``ledger`` is the folder of an
    earlier scan to go on from; without it, all blobs are scanned into a new one. Other
    columns are not read.
    """
    seen = update_ledger(versions, ledger or new_output_dir(versions.sparkSession, "ledger"), rules)
    current = seen.filter(F.size("found") > 0).filter(F.arrays_overlap("rules", F.array(*[F.lit(r.key) for r in rules])))
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.key)])
    # A scan's findings by a rule count if it ran the rule in today's version.
    valid = F.filter("found", lambda f: F.array_contains(F.col("rules"), kinds[f["kind"]]))
    ranked = F.transform(valid, lambda f: F.struct(f["start"].alias("start"), order[f["kind"]].alias("rank"), f["end"].alias("end"), f["kind"].alias("kind")))
    current = current.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(ranked)))).alias("_found"))
    spread = current.select("blob", "_found", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    paths = _with_blob(versions, keys).drop("text").withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(SPREAD)).cast("int"))
    plain = F.transform("_found", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return paths.join(spread, ["blob", "_part"], "left").select(*keys, "blob", F.coalesce(plain, F.array().cast(FOUND)).alias("found"))


def document_secrets(docs: DataFrame) -> DataFrame:
    """Per document: secrets by kind, all places as ``kind:start:end``, and a digest of those
    that the first three rules found."""
    found = scan_versions(docs, ["doc_id"])
    base = [r.kind for r in RULES[:3]]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda f: f["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(places(of(*base)), 256).alias("base_sha256"), places(F.col("found")).alias("spans"),
    )
