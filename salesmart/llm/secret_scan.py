"""Secret scan over an incremental ledger of text blobs.

A text is named by its SHA-256, so a text that many paths or versions hold is
one blob.  The ledger is a stored table of the blobs scanned under each version
of the rules, with what each holds, clean blobs included.  A scan reads only
blobs that the ledger lacks under the current version, adds them to it, and
joins the findings back to every document that holds the blob.  Everything is
expressed with built-in column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch
from salesmart.session import path_exists


class Rule(NamedTuple):
    """Finds ``pattern`` leftmost first, without overlap; matches whose ``group`` has
    fewer than ``least`` characters are dropped after matching."""

    kind: str
    pattern: str
    group: int
    least: int


# Kinds of secrets in the order in which spans of equal start are listed.
RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}+", 0, 24),
)
RULES_VERSION = "1"

SPANS = "array<struct<start: int, kind: int, end: int>>"
LEDGER = f"blob binary, version string, spans {SPANS}"
# Texts are redacted in pieces of so many characters, so the work grows with their length alone.
PIECE = 1024


def matches(text: Column, rule: Rule, kind: int) -> Column:
    """Matches of one rule in order: kind, characters since the match before, length, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.arrays_zip(
        F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)).alias("gap"), found.alias("match"), sized.alias("part")
    )
    listed = F.transform(
        steps,
        lambda m: F.struct(
            F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"),
            (F.length(m["part"]) >= rule.least).alias("counts"),
        ),
    )
    return F.when(text.rlike(rule.pattern), listed).otherwise(
        F.array().cast("array<struct<kind: int, gap: int, size: int, counts: boolean>>")
    )


def blob_of(text: Column) -> Column:
    """Content address of a text; null reads as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_blobs(
    docs: DataFrame,
    ledger: DataFrame | None = None,
    rules: tuple[Rule, ...] = RULES,
    version: str = RULES_VERSION,
) -> DataFrame:
    """Ledger rows (blob, version, spans) for the blobs of ``docs`` not yet scanned.

    ``ledger`` holds the rows of earlier scans.  Each new blob is scanned once,
    in the document with the smallest doc_id that holds it.
    """
    blobs = docs.select(F.col("doc_id"), blob_of(F.col("text").cast("string")).alias("blob"))
    fresh = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if ledger is not None:
        fresh = fresh.join(ledger.where(F.col("version") == version), "blob", "left_anti")
    # The small side is hashed, so the texts pass through without being sorted.
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.join(
        fresh.select("doc_id").distinct().hint("shuffle_hash"), texts["doc_id"].eqNullSafe(fresh["doc_id"]), "left_semi"
    )
    # One row per match leaves the texts; places are running sums, so long texts take no longer per match.
    listed = F.concat(*(matches(F.col("text"), r, i) for i, r in enumerate(rules)))
    # Rows that repeat a doc_id and its text are told apart, so that their matches don't mix.
    named = texts.select(blob_of(F.col("text")).alias("blob"), F.monotonically_increasing_id().alias("row"), listed.alias("listed"))
    steps = named.select("blob", "row", F.posexplode_outer("listed").alias("place", "m")).repartition("blob")
    so_far = Window.partitionBy("blob", "row", "m.kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ended = steps.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far).cast("int"))
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), F.col("m.kind").alias("kind"), F.col("end"))
    listed = F.array_sort(F.collect_list(F.when(F.col("m.counts"), span)))
    found = ended.groupBy("blob", "row").agg(listed.alias("spans")).groupBy("blob").agg(F.first("spans").alias("spans"))
    return found.select("blob", F.lit(version).alias("version"), F.col("spans").cast(SPANS).alias("spans"))


def update_ledger(docs: DataFrame, folder: str) -> DataFrame:
    """Scan what the ledger stored in ``folder`` lacks, add it there, and return the ledger.

    The ledger is started if the folder doesn't exist.  A run that fails adds
    nothing; runs at the same time may add a blob twice, with equal findings.
    """
    spark = docs.sparkSession
    known = spark.read.schema(LEDGER).parquet(folder) if path_exists(spark, folder) else None
    scan_blobs(docs, known).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def join_findings(docs: DataFrame, ledger: str | None) -> DataFrame:
    """(row, spans, cuts): every row of ``docs`` as a struct, with the findings in its text; null if clean.

    ``cuts`` lists for each piece of the text the stretches to cut from it, and
    whether the secret begins there.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    known = update_ledger(docs, ledger or f"{scratch.folder}/ledger")
    # Most blobs hold nothing: only findings travel back to the documents.
    found = known.where((F.col("version") == RULES_VERSION) & (F.size("spans") > 0)).groupBy("blob").agg(
        F.first("spans").alias("spans")
    )
    s, piece = F.col("s"), F.col("piece")
    cut = F.when(
        s.isNotNull(),
        F.struct(
            F.greatest(s["start"] - piece * PIECE, F.lit(0)).alias("start"),
            (s["start"] >= piece * PIECE).alias("opens"),
            F.least(s["end"] - piece * PIECE, F.lit(PIECE)).alias("end"),
        ),
    )
    first, last = (F.floor(x / PIECE).cast("int") for x in (s["start"], s["end"] - 1))
    whole = F.sequence(F.lit(0), F.floor(F.array_max(F.transform("spans", lambda x: x["end"])) / PIECE).cast("int"))
    pieces = found.select("blob", F.explode("spans").alias("s")).select("blob", "s", F.explode(F.sequence(first, last)).alias("piece"))
    pieces = pieces.unionByName(found.select("blob", F.explode(whole).alias("piece")), allowMissingColumns=True)
    cuts = pieces.groupBy("blob", "piece").agg(F.array_sort(F.collect_list(cut)).alias("cuts")).groupBy("blob").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("piece", "cuts"))), lambda p: p["cuts"]).alias("cuts")
    )
    # Stored, their size is known before the join: while they are few, no text is moved.
    found, _ = scratch.store(found.join(cuts, "blob"))
    rows = docs.select(F.struct("*").alias("row"), blob_of(F.col("text").cast("string")).alias("blob"))
    return rows.join(found, "blob", "left").drop("blob")


def with_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with a column ``secret_spans``: what each row's whole text holds.

    Spans are sorted by start, then kind.  Null and empty texts have none.
    Rows that repeat a doc_id are returned as often as they occur.  ``ledger``
    names the folder of a lasting ledger; without one all texts are scanned.
    A column ``secret_spans`` of ``docs`` gives way to the new one.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "secret_spans"]
    return join_findings(docs, ledger).select(*kept, F.coalesce("spans", F.array().cast(SPANS)).alias("secret_spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", ledger: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` brought up to date.

    Overlapping secrets share one mark.  Null, empty and clean texts stay as
    they are; every row is returned, repeated ones as often as they occur.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def redacted(part: Column, cuts: Column) -> Column:
        def step(done: Column, cut: Column) -> Column:
            apart = cut["start"] >= done["at"]
            between = F.substring(part, done["at"] + 1, cut["start"] - done["at"])
            grown = F.concat(done["text"], between, F.when(cut["opens"], mark).otherwise(""))
            return F.struct(
                F.greatest(done["at"], cut["end"]).alias("at"), F.when(apart, grown).otherwise(done["text"]).alias("text")
            )

        end = F.aggregate(cuts, start, step)
        return F.concat(end["text"], F.substring(part, end["at"] + 1, F.lit(PIECE)))

    text, hit = F.col("row")["text"], F.col("cuts").isNotNull()
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    clean = F.array_join(
        F.transform(parts, lambda part, i: F.coalesce(redacted(part, F.get(F.col("cuts"), i)), part)), ""
    )
    found = join_findings(docs, ledger).withColumn("clean", F.when(hit, clean).otherwise(text))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        size = F.length("clean").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(hit, size).otherwise(F.col("row")["n_chars"])
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
