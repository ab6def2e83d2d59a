"""Incremental secret scanning across all document versions, deduplicated by content.

A text's *blob id* is the SHA-256 of its content, and a rule's *version* is a digest of its
definition. A ledger records the scanned (blob, rule version) pairs and their findings. Each run
scans only the missing pairs: new content against all rules, and all content against new or
modified rules. Findings are then joined back to every occurrence of the blob.

Only built-in Spark functions are used. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import aliased_exprs, quoted
from shelfcast.llm.corpus import sparse_join, working_tables
from shelfcast.operators.skew import lookup_join
from shelfcast.sources import files
from shelfcast.sources.scratch import materialize, make_scratch_folder

REDACTED = "[REDACTED]"

_FINDING_SCHEMA = (
    "rule_version string, start long, end long, byte_start long, byte_end long"
)
_LEDGER_SCHEMA = f"blob_id binary, rule_versions array<string>, findings array<struct<{_FINDING_SCHEMA}>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches are reported as secrets.

    A match is dropped if its capture ``group`` has fewer than ``min_length`` characters. ``needle``
    is a substring prefilter that avoids running the regex on most texts.
    """

    kind: str
    pattern: str
    needle: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        digest = hashlib.sha256(json.dumps(asdict(self)).encode()).hexdigest()
        return f"{self.kind}@{digest[:16]}"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", needle="AKIA"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Match a complete key through its END line, including any headers, indentation or escapes. Match a
# truncated key through its last Base64 line.
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_BODY = rf"(?:(?!-----)[\s\S])*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY_BODY = r"(?:[A-Za-z0-9+/=\\]|[\r\n][ \t]*+)*+"
_PRIVATE_KEY_PATTERN = (
    f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})"
)

# Published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY_PATTERN, needle="-----BEGIN"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", needle="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", needle="xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", needle="k_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", needle="AIza"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", needle=".eyJ"
    ),
    SecretRule(
        "url_login", r"(?<=://)[^\s/:@]{1,128}:[^\s/@]{3,128}(?=@)", needle="://"
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def _content() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _blob_id() -> Column:
    return F.unhex(F.sha2(_content(), 256)).alias("blob_id")


def _build_rule_map(rules: Sequence[SecretRule]) -> Column:
    """Build a map from rule version to the rule's fields and its ``rank`` in the list."""
    entries = []
    for rank, rule in enumerate(rules):
        fields = {**asdict(rule), "rank": rank}
        definition = F.struct(
            *(F.lit(value).alias(name) for name, value in fields.items())
        )
        entries += [F.lit(rule.version), definition]
    return F.create_map(*entries)


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob against its ``rule_versions`` and return the blobs that have ``findings``.

    Spark's regex extraction does not return offsets. Splitting on the pattern gives the gaps
    between matches, so each end offset is the cumulative sum of gap and match lengths.
    """
    blob_rules = blobs.select(
        "blob_id", "text", F.explode("rule_versions").alias("rule_version")
    )
    hits = blob_rules.withColumn(
        "rule", _build_rule_map(rules)[F.col("rule_version")]
    ).filter("contains(text, rule.needle) AND regexp_like(text, rule.pattern)")
    segments = F.arrays_zip(
        F.expr("split(text, rule.pattern)"),
        F.expr("regexp_extract_all(text, rule.pattern, 0)"),
        F.expr("regexp_extract_all(text, rule.pattern, rule.group)"),
    ).cast("array<struct<gap string, matched string, secret string>>")
    matches = (
        hits.select(
            "blob_id", "rule_version", "rule", F.posexplode(segments).alias("nth", "it")
        )
        .filter("it.matched IS NOT NULL")
        .select(
            "blob_id",
            "rule_version",
            "nth",
            *aliased_exprs(
                chars="length(it.matched)",
                bytes="octet_length(it.matched)",
                gap_chars="length(it.gap)",
                gap_bytes="octet_length(it.gap)",
                long_enough="length(it.secret) >= rule.min_length",
            ),
        )
        .distinct()
    )
    cumulative_window = Window.partitionBy("blob_id", "rule_version").orderBy("nth")
    with_offsets = matches.withColumns(
        {
            "end": F.expr("sum(gap_chars + chars)").over(cumulative_window),
            "byte_end": F.expr("sum(gap_bytes + bytes)").over(cumulative_window),
        }
    )
    finding_fields = "rule_version, end - chars AS start, end, byte_end - bytes AS byte_start, byte_end"
    agg_exprs = aliased_exprs(findings=f"collect_list(struct({finding_fields}))")
    return with_offsets.filter("long_enough").groupBy("blob_id").agg(*agg_exprs)


@dataclass(frozen=True)
class SecretLedger:
    """The scan history stored under ``root``, together with the active rules.

    The ledger is append-only and each row is self-contained: it lists a blob, a set of rule
    versions and all of their findings. A run that fails partway leaves the ledger consistent.
    """

    spark: SparkSession
    root: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    @classmethod
    def temporary(cls, spark: SparkSession) -> "SecretLedger":
        """Create an empty ledger in scratch space."""
        return cls(spark, make_scratch_folder(spark, "ledger"))

    def entries(self) -> DataFrame:
        """Read the ledger: ``blob_id``, the ``rule_versions`` scanned, and their ``findings``."""
        files.make_folder(self.spark, self.root)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.root)

    def _entries_for(self, locations: DataFrame) -> DataFrame:
        """Return the entries for this run's blobs. Small runs avoid shuffling other entries."""
        return self.entries().join(
            locations.select("blob_id").distinct(), "blob_id", "left_semi"
        )

    def _unseen(self, locations: DataFrame) -> DataFrame:
        """Return blobs with unscanned ``rule_versions``, each with one location to read it from."""
        entries = self._entries_for(locations)
        scanned = entries.groupBy("blob_id").agg(
            F.collect_set("rule_versions").alias("seen")
        )
        blobs = locations.groupBy("blob_id").agg(
            F.min(F.xxhash64("place")).alias("place_hash")
        )
        active_versions = F.lit([rule.version for rule in self.rules]).cast(
            "array<string>"
        )
        missing_versions = F.coalesce(
            F.array_except(active_versions, F.flatten("seen")), active_versions
        )
        pending = blobs.join(scanned, "blob_id", "left").withColumn(
            "rule_versions", missing_versions
        )
        return pending.drop("seen").filter("size(rule_versions) > 0")

    def _catch_up(self, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Scan pending blobs, update the ledger and return each row's ``place`` and ``blob_id``."""
        location = F.struct(*map(quoted, keys))
        with working_tables(self.spark, "secrets") as store:
            locations = materialize(
                versions.select(location.alias("place"), _blob_id()), "places"
            )
            pending = store(self._unseen(locations))
            if not pending.isEmpty():
                texts = versions.select(
                    _blob_id(),
                    F.xxhash64(location).alias("place_hash"),
                    _content().alias("text"),
                )
                findings = _scan(
                    texts.join(pending, ["blob_id", "place_hash"]), self.rules
                )
                new_entries = pending.drop("place_hash").join(
                    findings, "blob_id", "left"
                )
                new_entries.write.mode("append").parquet(self.root)
        return locations

    def _findings(self, locations: DataFrame) -> DataFrame:
        """Return one row per finding in this run's blobs, limited to the active rules."""
        findings = self._entries_for(locations).select("blob_id", F.inline("findings"))
        rule = F.try_element_at(_build_rule_map(self.rules), F.col("rule_version"))
        return findings.withColumn("rule", rule).filter("rule IS NOT NULL")

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keys`` (such as path and commit), ``blob_id`` and ``findings``.

        A finding has a ``kind`` and the ``start`` and ``end`` of the full match, as zero-based,
        end-exclusive code point offsets. Findings are sorted by start, then by rule order.

        Null text is treated as empty and has no findings. Long texts are not truncated. All rows
        are returned, including duplicates and rows with null keys. Other columns are ignored, and
        empty input produces empty output.
        """
        locations = self._catch_up(versions, keys)
        sorted_expr = (
            "sort_array(collect_set(struct(start, rule.rank, end, rule.kind)))"
        )
        findings_expr = (
            f"transform({sorted_expr}, it -> struct(it.kind, it.start, it.end))"
        )
        findings_type = "array<struct<kind string, start long, end long>>"
        by_blob = (
            self._findings(locations)
            .groupBy("blob_id")
            .agg(*aliased_exprs(findings=findings_expr))
        )
        return lookup_join(
            locations, materialize(by_blob, "findings"), ["blob_id"]
        ).select(
            "place.*",
            F.lower(F.hex("blob_id")).alias("blob_id"),
            F.coalesce("findings", F.array()).cast(findings_type).alias("findings"),
        )

    def redact(self, documents: DataFrame, marker: str = REDACTED) -> DataFrame:
        """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

        Overlapping or adjacent findings are merged into one marker. Texts without findings,
        including nulls, are unchanged.
        """
        locations = self._catch_up(documents, ["doc_id"])
        preceding_window = (
            Window.partitionBy("blob_id")
            .orderBy("byte_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = "struct(zeroifnull(hidden_to) AS start, byte_start - zeroifnull(hidden_to) AS length)"
        is_span_start = "hidden_to IS NULL OR byte_start > hidden_to"
        unredacted_ranges = (
            self._findings(locations)
            .withColumn("hidden_to", F.max("byte_end").over(preceding_window))
            .groupBy("blob_id")
            .agg(
                *aliased_exprs(
                    gaps=f"sort_array(collect_list({gap}) FILTER (WHERE {is_span_start}))",
                    tail="max(byte_end)",
                )
            )
        )
        nested_docs = documents.select(
            F.struct("*").withField("text", F.lit("")).alias("document"),
            F.col("text").cast("binary").alias("content"),
            _blob_id(),
        )
        gap_texts = "transform(gaps, gap -> string(substring(content, gap.start + 1, gap.length)))"
        parts = F.expr(
            f"array_append({gap_texts}, string(substring(content, tail + 1)))"
        )
        text = F.coalesce(F.array_join(parts, marker), F.col("content").cast("string"))
        joined = sparse_join(
            nested_docs, materialize(unredacted_ranges, "clear"), "blob_id", "left"
        )
        return joined.select(
            F.col("document").withField("text", text).alias("it")
        ).select("it.*")
