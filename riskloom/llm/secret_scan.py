"""Incremental secret scanning across all file versions, with a persistent cache of scan results.

Uses only built-in Spark functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    flatten,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions.sql import quote
from riskloom.llm.frames import (
    join_to_documents,
    join_lookup_table,
    store,
    text_or_empty,
)
from riskloom.sources.workspace import Workspace


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    Reports the leftmost, non-overlapping matches of ``pattern`` whose capture ``group`` has at
    least ``min_length`` characters. The pattern must not match the empty string. ``needs`` is a
    substring present in every match, used as a prefilter so that most texts skip the regex.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    needs: str = ""

    @property
    def version(self) -> str:
        """Return a fingerprint that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Credential assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    SecretRule("assign", f"(?i){_ASSIGNMENT_PATTERN}", min_length=6, group=2),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20, needs="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----",
        needs="-----BEGIN",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", needs=".eyJ"
    ),
    SecretRule("code_host_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", needs="_"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", needs="xox"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*", needs="Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s:/@]{3,}+(?=@)", needs="://"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SCANS_TABLE = "scans"
_HITS_TYPE = "array<struct<start: long, end: long, rule: string>>"
_ENTRY_SCHEMA = f"blob binary, rules array<string>, hits {_HITS_TYPE}"
_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class BlobScanCache:
    """Persistent cache of scan results, keyed by content hash and rule version.

    Only SHA-256 hashes and match offsets are stored, so the cache contains no secrets. Each scan
    appends one directory that becomes visible once complete, so an interrupted scan is safe to
    retry. Only one job may scan at a time. If ``root`` is omitted, a new cache is created.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._workspace = Workspace(spark, root)

    def entries(self) -> DataFrame:
        """Return one row per scan and ``blob`` with the applied ``rules`` versions and ``hits``."""
        spark = self._workspace.spark
        scan_dirs = self._workspace.history(_SCANS_TABLE)
        if not scan_dirs:
            return create_local_dataframe(spark, [], _ENTRY_SCHEMA)
        return spark.read.schema(_ENTRY_SCHEMA).parquet(*scan_dirs)

    def scan(
        self,
        file_versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Return each row's ``keys`` (such as path and commit), ``blob_id`` and ``findings``.

        Each distinct ``text`` is scanned once per rule version, across all rows and runs. Findings
        have ``kind``, ``start`` and ``end`` (code points, end exclusive) and span the full match.
        They are sorted by start offset, then by position in ``rules``.

        Null text is treated as empty and has no findings. Keys may be null or duplicated.
        """
        if not rules or len({rule.version for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and none of them twice")
        files = file_versions.select(
            struct(*map(quote, keys)).alias("path"), text_or_empty()
        )
        files = files.selectExpr(
            "*", "unhex(sha2(text, 256)) AS blob", "xxhash64(path) AS holder"
        )
        paths = store(files.drop("text"))
        blobs = store(self._blobs(paths, rules))
        pending_blobs = blobs.filter("size(rules) > 0")
        if not pending_blobs.isEmpty():
            hits = _find_secret_matches(
                _select_blobs_to_scan(files.drop("path"), blobs, rules), rules
            )
            entries = pending_blobs.select("blob", "rules").join(hits, "blob", "left")
            self._workspace.publish(_SCANS_TABLE, entries.write.parquet)

        return join_lookup_table(
            paths, store(self._findings(rules)), ["blob"], "left"
        ).select(
            "path.*",
            lower(F.hex("blob")).alias("blob_id"),
            coalesce("findings", array().cast(_FINDINGS_TYPE)).alias("findings"),
        )

    def _blobs(self, paths: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's canonical row (``holder``), duplicate flag and pending ``rules``."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = coalesce(
            array_except(_versions(rules), "seen"), _versions(rules)
        )
        return (
            paths.groupBy("blob")
            .agg(F.min("holder").alias("holder"), (count("*") > 1).alias("has_copies"))
            .join(applied_rules, "blob", "left")
            .select("blob", "holder", "has_copies", pending_rules.alias("rules"))
        )

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return sorted findings for each blob that has hits for the given rule versions."""
        rule_position = array_position(_versions(rules), col("rule")).cast("int")
        hits = (
            self.entries()
            .select("blob", inline("hits"))
            .withColumn("place", rule_position)
        )
        sorted_hits = array_sort(collect_set(struct("start", "place", "end")))
        kinds = lit([rule.kind for rule in rules])
        findings = transform(
            sorted_hits,
            lambda hit: struct(element_at(kinds, hit.place), hit.start, hit.end),
        )
        hits_by_blob = hits.filter("place > 0").groupBy("blob")
        return hits_by_blob.agg(findings.cast(_FINDINGS_TYPE).alias("findings"))


def _versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _select_blobs_to_scan(
    files: DataFrame, blobs: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the canonical row of each blob that needs scanning, with its pending ``rules``.

    The texts are joined to the smaller of two sets: pending blobs, which are few in a rescan, or
    cached and duplicated blobs, which are few in an initial scan.
    """
    is_pending = size("rules") > 0
    is_cached = size("rules") < len(rules)
    is_cached_or_duplicate = is_cached | col("has_copies")
    n_pending, n_cached_or_duplicate = blobs.select(
        count_if(is_pending), count_if(is_cached_or_duplicate)
    ).first()
    if n_pending <= n_cached_or_duplicate:
        return join_to_documents(files, blobs.filter(is_pending), ["blob", "holder"])
    blob_lookup = blobs.filter(is_cached_or_duplicate).select(
        "blob",
        col("holder").alias("chosen"),
        when(is_cached, col("rules")).alias("rules"),
    )
    canonical_files = join_lookup_table(files, blob_lookup, ["blob"], "left").filter(
        "chosen IS NULL OR chosen = holder"
    )
    return canonical_files.withColumn(
        "rules", coalesce("rules", _versions(rules))
    ).filter(is_pending)


def _find_secret_matches(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``hits`` per matching blob. End offsets are a running sum of gap and match lengths."""
    per_rule = blobs.select("blob", inline(array(*map(_build_rule_matches, rules))))
    matches = per_rule.select(
        "blob", "rule", posexplode("matches").alias("index", "match")
    )
    # Deduplicate: identical rows share the same holder, so their matches would be double-counted.
    matches = matches.select("blob", "rule", "index", "match.*").distinct()
    running_window = Window.partitionBy("blob", "rule").orderBy("index")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    hit = struct((col("end") - col("length")).alias("start"), "end", "rule")
    return (
        with_offsets.filter("counts")
        .groupBy("blob")
        .agg(collect_list(hit).alias("hits"))
    )


def _build_rule_matches(rule: SecretRule) -> Column:
    """Build a struct of the rule's version and its matches, evaluated only if the rule is pending.

    Each match has the preceding ``gap``, its ``length``, and ``counts``, which is true if the
    capture group meets ``min_length``.
    """
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern, -1).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("measured"),
    )
    matches = transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part: struct(
            length(part.gap).alias("gap"),
            length(part.whole).alias("length"),
            (length(part.measured) >= rule.min_length).alias("counts"),
        ),
    )
    should_scan = array_contains("rules", rule.version) & text.contains(rule.needs)
    matches_or_null = when(should_scan & text.rlike(rule.pattern), matches)
    return struct(lit(rule.version).alias("rule"), matches_or_null.alias("matches"))
