"""Incremental secret scanning over every version of every file, using DataFrame functions.

Texts are content-addressed by digest. A ledger records the scan result for each text and rule
version, so copies, renames, reverts and reruns never trigger a rescan, and editing a rule only
reruns that rule.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.llm.spans import SPANS_SCHEMA, sort_spans, find_regex_matches, make_span
from floorwatch.operators.balance import fits_broadcast
from floorwatch.sources.folders import Folder, read_parquet
from floorwatch.sources.scratch import materialize

LEDGER_SCHEMA = (
    f"blob_id binary, rule_version string, n_spans int, spans {SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition does."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: Column) -> Column:
        """Return the spans in the text that match this rule."""

        def meets_min_length(match: Column) -> Column:
            captured = F.regexp_extract(match["value"], self.pattern, self.group)
            return F.length(captured) >= self.min_length

        valid_matches = F.filter(
            find_regex_matches(text, self.pattern), meets_min_length
        )
        return F.transform(
            valid_matches, lambda match: make_span(F.lit(self.kind), match)
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats for private keys, service tokens, JWTs and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule(
        "service_token",
        r"(?:gh[oprsu]_|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"(?<=://)[^\s:/@]{1,128}+:[^\s/@]{3,128}+(?=@)"),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """Stores all scan results, with one entry per text and rule version, including clean scans."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def entries(self) -> DataFrame:
        """Return a snapshot of the entries that is unaffected by later scans."""
        folder = self._folder
        scan_paths = [f"{folder.location}/{name}" for name in folder.glob("version=*")]
        return read_parquet(folder.spark, LEDGER_SCHEMA, scan_paths)

    def unseen(self, file_versions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each distinct `text` that needs scanning, with pending rule versions in `due`."""
        blobs = file_versions.select(_blob_id().alias("blob_id"), "text")
        if self._folder.numbers("version"):
            # Find pending blobs by digest. If few, broadcast them to avoid shuffling other texts.
            digests = self._with_due(blobs.select("blob_id").distinct(), rules)
            pending_ids = materialize(digests.select("blob_id"), "blobs")
            if fits_broadcast(pending_ids):
                blobs = blobs.join(F.broadcast(pending_ids), "blob_id", "left_semi")
        return self._with_due(blobs.dropDuplicates(["blob_id"]), rules)

    def update(self, file_versions: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan pending (text, rule version) pairs and append their entries atomically."""

        def build_entry(rule: Rule) -> Column:
            spans = F.when(
                F.array_contains("due", rule.version), rule.spans(F.col("text"))
            )
            return F.struct(
                F.lit(rule.version).alias("rule_version"), spans.alias("spans")
            )

        scanned = (
            self.unseen(file_versions, rules)
            .select("blob_id", F.inline(F.array(*map(build_entry, rules))))
            .filter(F.col("spans").isNotNull())
            .select(
                "blob_id", "rule_version", F.size("spans").alias("n_spans"), "spans"
            )
        )
        self._folder.publish_version(scanned.write.format("parquet"))

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return `blob_id` and `secrets` for texts with at least one match for these rules."""
        # Deduplicate with collect_set, since concurrent scans may have recorded the same entry.
        spans = sort_spans(
            F.flatten(F.collect_set("spans")), [rule.kind for rule in rules]
        )
        matched = self._of(rules).filter(F.col("n_spans") > 0)
        return matched.groupBy("blob_id").agg(spans.alias("secrets"))

    def _with_due(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        seen = (
            self._of(rules)
            .groupBy("blob_id")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        required = F.lit([rule.version for rule in rules])
        pending = F.coalesce(F.array_except(required, "seen"), required).alias("due")
        annotated = blobs.join(seen, "blob_id", "left").select(*blobs.columns, pending)
        return annotated.filter(F.size("due") > 0)

    def _of(self, rules: Sequence[Rule]) -> DataFrame:
        return self.entries().filter(
            F.col("rule_version").isin([rule.version for rule in rules])
        )


def scan_secrets(
    file_versions: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the ledger and add the `blob_id` and `secrets` of each row's `text`.

    Each row is one version of one path. Its identifying columns are passed through, even if null,
    and existing `blob_id` and `secrets` columns are replaced. `secrets` lists spans by start, then
    by rule order. A null text is treated as the empty blob. Duplicate rows are preserved in the
    output, but texts are deduplicated before being shuffled for the scan.
    """
    ledger.update(file_versions, rules)
    # Materialize to count the findings and to let Spark split skewed blobs in a shuffle join.
    findings = materialize(ledger.findings(rules), "secrets")
    if fits_broadcast(findings.select(F.explode("secrets"))):
        findings = F.broadcast(findings)
    return (
        file_versions.drop("secrets")
        .withColumn("blob_id", _blob_id())
        .join(findings, "blob_id", "left")
        .withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS_SCHEMA)))
    )


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
