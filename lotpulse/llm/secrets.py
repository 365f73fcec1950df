"""Secret scans of whole texts, with ownership frequency over the corpus.

Fixed patterns find assignments to secret-like names, access-key ids and long hexadecimal
runs. Other long tokens that mix letters and digits are candidates: they count as secrets
only if a single owner holds the same value, in no more than MAX_REPOSITORIES repositories. A
value that several owners share, or that one owner repeats more widely, is a copied example,
such as one from documentation. Paths of urls and words joined by signs are no candidates.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.llm.arrow_rows import add_columns, read_documents
from lotpulse.llm.staging import stage

KINDS = ("assign", "access", "hex", "owned")
MAX_OWNERS = 1
MAX_REPOSITORIES = 100
MIN_VALUE, MIN_ACCESS, MIN_HEX, MIN_TOKEN, MIN_DIFFERENT = 6, 20, 24, 20, 10
MASK = "[secret]"

_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{%d,}" % MIN_TOKEN)
#: Host and path of a url, without a password in front and the query behind.
_PATH = re.compile(r"""://(?:[^\s/?#@"'<>]*@)?([^\s?#"'<>]*)""")
#: Numbers and words joined by signs, as in file names and paths without a scheme.
_PART = "(?:[0-9]+|[A-Z]?[a-z]+|[A-Z]+)"
_READABLE = re.compile(rf"[+/_=-]*{_PART}(?:[+/_=-]+{_PART})*[+/_=-]*")
_HEX_RUNS = bytes.maketrans(bytes(range(256)), bytes(48 if chr(i) in "0123456789abcdef" else 32 for i in range(256)))
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("value", T.BinaryType())]))


def scan_text(text: str, raw: bytes) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every base match and candidate, by start and kind.

    ``raw`` is the text in UTF-8; plain byte searches tell which patterns can match at all.
    """
    found = []
    lowered = raw.translate(_LOWER)
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if b"0" * MIN_HEX in raw.translate(_HEX_RUNS):
        found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    if b"0" in raw.translate(_DIGITS):
        taken = [(start, end) for start, _, end, _ in found]
        if b"://" in raw:
            taken += [m.span(1) for m in _PATH.finditer(text)]
        taken.sort()
        at = last = 0  # ``last`` is where the spans that begin before the token's end reach to
        for m in _TOKEN.finditer(text):
            value = m[0]
            while at < len(taken) and taken[at][0] < m.end():
                last = max(last, taken[at][1])
                at += 1
            if (last <= m.start() and len(set(value)) >= MIN_DIFFERENT and any(c.isalpha() for c in value)
                    and not _READABLE.fullmatch(value)):
                found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def scan(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The ``keep`` columns with all ``matches`` of each text; values only as digests."""

    def start():
        def make(texts: pa.Array) -> list[pa.Array]:
            rows = [[] if not raw else
                    [(a, kind, b, hashlib.sha256(value.encode()).digest()[:16])
                     for a, kind, b, value in scan_text(raw.decode(), raw)]
                    for raw in texts.cast(pa.binary()).to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                       ("value", pa.binary())]))
            named = [[{"start": a, "kind": k, "end": b, "value": v} for a, k, b, v in row] for row in rows]
            return [pa.array(named, kind)]

        return make

    return add_columns(docs, text, list(keep), T.StructType([T.StructField("matches", SPANS)]), start)


def ownership(matches: DataFrame, owner: str, repository: str) -> DataFrame:
    """Distinct owners and repositories of each value; nulls count as one owner together."""
    return (matches.select("value", F.col(owner).cast("string").alias("_owner"), F.col(repository).alias("_place"))
            .distinct().groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("_places"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("_places").alias("repositories")))


def find_secrets(docs: DataFrame, text: str = "text", owner: str = "source",
                 keep: tuple[str, ...] = ("doc_id", "source"), repository: str | None = None) -> DataFrame:
    """One row per document: the ``keep`` columns and ``spans``.

    ``spans`` holds (start, kind, end, live) by start and kind, where kind counts KINDS from
    0 and positions count characters. Base matches always stay. Candidates are added if their
    value is live-looking: at most MAX_OWNERS owners and MAX_REPOSITORIES repositories have it.
    ``live`` says that of base matches too. Without a ``repository`` column each distinct text
    stands for one, so exact copies count once. Null and empty texts have no spans; repeated rows get equal spans.
    """
    keep = tuple(dict.fromkeys((*keep, owner)))
    placed = docs.withColumn("_repository", F.xxhash64(F.col(repository or text)))
    found = stage(scan(placed, text, (*keep, "_repository")).withColumn("_row", F.monotonically_increasing_id()),
                  "secret_matches")
    matches = found.select("_row", owner, "_repository", F.explode("matches").alias("match")).select(
        "*", F.col("match.value").alias("value"))
    live = (F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES)
    judged = (matches.select("_row", "value", "match")
              .join(ownership(matches, owner, "_repository"), "value").withColumn("live", live)
              .where((F.col("match.kind") < 3) | F.col("live"))
              .groupBy(F.col("_row").alias("_match_row"))
              .agg(F.array_sort(F.collect_list(F.struct("match.start", "match.kind", "match.end", "live")))
                   .alias("spans")))
    return (found.join(judged, F.col("_row") == F.col("_match_row"), "left")
            .select(*keep, F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans")))


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_text(text: str, spans: list[tuple[int, int]]) -> str:
    """Put MASK in place of every span, once for spans that overlap or touch."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start > at or not parts:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", owner: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with every secret masked; all rows and columns stay.

    Spans come back to their texts by digest, owner and key, so repeated rows are
    masked alike.
    """
    columns = docs.columns
    keys = {"_digest": F.sha2(F.col(text), 256), "_owner_key": F.col(owner).cast("string"),
            "_place_key": F.col(key).cast("string")}
    keyed = docs.withColumns(keys)
    places = F.transform(F.col("spans"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    spans = (find_secrets(keyed, text, "_owner_key", ("_digest", "_place_key"))
             .where(F.size("spans") > 0).select(*(F.col(k).alias(f"{k}_") for k in keys), places.alias("_spans"))
             .dropDuplicates([f"{k}_" for k in keys]))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else mask_text(t, [(x["start"], x["end"]) for x in s])
                          for t, s in zip(texts, found)], dtype=object)

    on = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    joined = keyed.join(spans, on, "left")
    return joined.withColumn(text, masked(text, "_spans")).select(*columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of each base kind, spans and how many look live."""
    found = find_secrets(read_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(span_text(base, KINDS), 256).alias("base_sha256"),
                        span_text(F.col("spans"), KINDS).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
