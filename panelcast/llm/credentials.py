"""Find credentials in texts and tell widely copied examples from owner-specific ones.

Three patterns give the base spans: assignments to a password-like name,
access key ids, and long hexadecimal runs.  Opaque mixed-case tokens are
further candidates.  The hash of every candidate's value is counted over the
corpus by distinct owners and documents: a value that many owners carry is a
copied example, one that stays with few owners looks live.  Opaque tokens
become spans only when they look live; base spans always stay.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table, sized
from panelcast.llm.wordarrays import sliced
from panelcast.session import stable

KINDS = ("assign", "access", "hex", "opaque")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MASK = "[removed credential]"

_FOUND = "array<struct<kind:int,start:int,end:int,value:binary>>"
_SCHEMA = f"doc string, owner string, n_assign long, n_access long, n_hex long, base_sha256 string, found {_FOUND}"


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Candidates of one text as ``(kind, start, end, value)``, offsets in code points, by start, then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(0, m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    base = list(found)
    for m in OPAQUE.finditer(text):
        value = m[0]
        if (any(c.isdigit() for c in value) and not value.islower() and not value.isupper()
                and any(c.isalpha() for c in value)
                and not any(a < m.end() and m.start() < b for _, a, b, _ in base)):
            found.append((3, m.start(), m.end(), value))
    return sorted(found, key=lambda x: (x[1], x[0]))


def _spans(found) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b, _ in found)


def _scan(batches):
    for batch in sliced(batches, "text"):
        rows = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "found")}
        for text in batch.column(2).to_pylist():
            found = find_candidates(text or "")
            base = [x for x in found if x[0] < 3]
            for k, name in enumerate(("n_assign", "n_access", "n_hex")):
                rows[name].append(sum(x[0] == k for x in base))
            rows["base_sha256"].append(hashlib.sha256(_spans(base).encode()).hexdigest())
            rows["found"].append([{"kind": k, "start": a, "end": b, "value": hashlib.sha256(v.encode()).digest()[:16]}
                                  for k, a, b, v in found])
        found = pa.array(rows["found"], pa.list_(pa.struct(
            [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(rows[n], pa.int64()) for n in ("n_assign", "n_access", "n_hex")),
             pa.array(rows["base_sha256"], pa.string()), found],
            names=["doc", "owner", "n_assign", "n_access", "n_hex", "base_sha256", "found"])


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 example_owners: int = 5) -> DataFrame:
    """One row per document: ``key``, base counts and digest, ``spans``, ``n_live`` and ``n_examples``.

    A credential that ``example_owners`` or more distinct owners carry is an example.  Null texts
    are empty; a null owner counts as one owner of its own.  Rows that repeat are reported each.
    """
    plain = documents.select(F.col(key).alias("k"), F.col(owner).cast("string").alias("o"), F.col(text).cast("string").alias("text"))
    schema = _SCHEMA.replace("doc string", f"doc {plain.schema['k'].dataType.simpleString()}")
    scanned = stable(plain.mapInArrow(_scan, schema).withColumn("row", F.monotonically_increasing_id()))
    found = scanned.where(F.size("found") > 0).select(
        "row", F.coalesce("owner", F.lit("")).alias("owner"), F.explode("found").alias("c")).select("row", "owner", "c.*")
    # One row per value and owner first, so a value copied a million times is summed before it is shuffled.
    owners = found.groupBy("value", "owner").agg(F.count("*").alias("uses")).groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("uses").alias("uses"))
    judged = found.join(owners, "value").withColumn("live", F.col("owners") < example_owners).where((F.col("kind") < 3) | F.col("live"))
    names = F.array(*(F.lit(k) for k in KINDS))
    per_row = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("all"),
        F.sum(F.col("live").cast("long")).alias("n_live"), F.sum((~F.col("live")).cast("long")).alias("n_examples"))
    spans = F.array_join(F.transform("all", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return scanned.join(per_row, "row", "left").select(
        F.col("doc").alias(key), "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce(spans, F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"))


def _mask(text: str | None, spans: str | None) -> str | None:
    """The text with its spans (overlapping ones merged) replaced by ``MASK``."""
    if text is None or not spans:
        return text
    out, at = [], 0
    for start, end in sorted((int(a), int(b)) for _, a, b in (s.split(":") for s in spans.split(","))):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(documents: DataFrame, text: str = "text", owner: str = "source") -> DataFrame:
    """The same documents with every span of ``scan_secrets`` replaced by a marker, all columns kept.

    Spans are joined by the text's hash, since equal texts have equal spans.
    """
    keyed = documents.select(F.xxhash64(text).alias("masked_key"), text, owner)
    spans = scan_secrets(keyed, "masked_key", text, owner).where("spans <> ''").select(
        "masked_key", F.col("spans").alias("masked_spans")).distinct()
    mask = F.udf(_mask, "string")
    joined = documents.join(sized(spans), F.xxhash64(text) == F.col("masked_key"), "left")
    return joined.withColumn(text, mask(text, "masked_spans")).select(documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document, by their ownership over the corpus."""
    return scan_secrets(read_table(spark, folder, "documents"))
