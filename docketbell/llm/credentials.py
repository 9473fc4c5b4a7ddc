"""Detect credentials in text using only built-in DataFrame functions.

A credential often has several components: an identifier, a secret and an endpoint. Strong patterns are always
reported. Weak patterns, such as a username or a short password, are reported only if an interval join finds a
complementary component nearby in the same paragraph.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from docketbell.functions.columns import any_of, first_match
from docketbell.llm.frames import (
    join_results,
    digest,
    materialize_with_cleanup,
    explode_keyed,
)
from docketbell.llm.spans import replace_spans
from docketbell.sources.storage import stage

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("short_secret", "opaque", "identity", "endpoint")

_FINDINGS = "array<struct<kind: string, start: long, end: long, linked: boolean>>"

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)"
_ACCESS = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
_OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"
_IDENTITY = rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_ASSIGNED}[a-z0-9_.@-]{{3,}}"
_ENDPOINT = (
    r"""(?i)(?<![a-z0-9])(?:[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+"""
    rf"|(?:host(?:name)?|server|endpoint){_ASSIGNED}[a-z0-9][a-z0-9.:/_-]{{2,}}"
    r"|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{2,5})?(?![0-9]))"
)
_BLANK_LINE = r"\n[\x20\t\r]*+\n"


@dataclass(frozen=True)
class _CredentialDetector:
    """A regex and the functions that assign each match a kind and a role. Matches with a null kind are dropped."""

    pattern: str
    kind: Callable[[Column], Column]
    role: Callable[[Column], Column]


def _constant(value: str | None) -> Callable[[Column], Column]:
    return lambda match: lit(value).cast("string")


def _assignment_kind(match: Column) -> Column:
    length = F.length(regexp_extract(match, _ASSIGN, 2))
    return first_match({"assign": length >= 12, "short_secret": length >= 4})


_DETECTORS = (
    _CredentialDetector(_ASSIGN, _assignment_kind, _constant("secret")),
    _CredentialDetector(_ACCESS, _constant("access"), _constant("identifier")),
    # Digit-only matches are more likely card or order numbers, so they get no role and are never linked.
    _CredentialDetector(
        _HEX, _constant("hex"), lambda match: when(match.rlike("[a-f]"), "secret")
    ),
    _CredentialDetector(
        _OPAQUE,
        lambda match: when(match.rlike("[a-z]") & match.rlike("[A-Z]"), "opaque"),
        _constant("secret"),
    ),
    _CredentialDetector(_IDENTITY, _constant("identity"), _constant("identifier")),
    _CredentialDetector(_ENDPOINT, _constant("endpoint"), _constant("endpoint")),
    _CredentialDetector(_BLANK_LINE, _constant("blank_line"), _constant(None)),
)


def find_credentials(docs: DataFrame, *, reach: int = 200) -> DataFrame:
    """Add a `credentials` array with each finding's `kind`, `start`, `end` (code points, end exclusive) and `linked`.

    Strong kinds are always reported: `assign` (12 or more characters assigned to a password, secret, token or API key),
    `access` (an access key id) and `hex` (16 or more hex digits). Weak kinds are reported only if linked:
    `short_secret` (the same assignment with 4 to 11 characters), `opaque` (20 or more mixed-case letters and digits),
    `identity` (an assigned username or client id) and `endpoint` (a URL, an assigned host or an IPv4 address).

    A secret is linked to an identifier or endpoint if they are in the same paragraph, at most `reach` characters
    apart, and do not overlap. Matches are leftmost and non-overlapping within a kind. Findings are sorted by start
    offset, then by kind in the order above.

    Only `text` is read, and it is never truncated. Identical texts get identical results, and null or empty texts get
    an empty array.
    """
    if reach < 1:
        raise ValueError("The reach must be positive.")
    findings = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _resolve_findings(stage(_extract_candidates(docs)), reach),
    )
    empty_array = array().cast(_FINDINGS)
    return join_results(
        docs,
        digest("text"),
        findings,
        lambda result: {"credentials": coalesce(result["findings"], empty_array)},
    )


def redact_credentials(
    docs: DataFrame, *, reach: int = 200, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Run `find_credentials` and replace each span in `text` with `replacement`. Offsets refer to the original text."""
    annotated = find_credentials(docs, reach=reach)
    return annotated.withColumn(
        "text", replace_spans(col("text"), col("credentials"), replacement)
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidates from each distinct text: `key`, `kind`, `role`, `start`, `end` and `scope` (paragraph index)."""

    # Splitting on a pattern yields the gaps between matches, so a cumulative sum of lengths gives the match offsets.
    def extract_matches(detector_id: int, detector: _CredentialDetector) -> Column:
        matched_strings = regexp_extract_all("text", lit(detector.pattern), 0).alias(
            "match"
        )
        pairs = arrays_zip(
            split("text", detector.pattern).alias("gap"), matched_strings
        )

        def build_match_struct(pair: Column) -> Column:
            return struct(
                lit(detector_id).alias("detector"),
                F.length(pair["gap"]).alias("gap"),
                F.length(pair["match"]).alias("length"),
                detector.kind(pair["match"]).alias("kind"),
                detector.role(pair["match"]).alias("role"),
            )

        return transform(
            F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
        )

    # Every finding is strong or linked to a secret, so texts that match none of these patterns can be skipped.
    candidate_docs = docs.where(
        any_of(
            col("text").rlike(pattern) for pattern in (_ASSIGN, _ACCESS, _HEX, _OPAQUE)
        )
    )
    all_matches = concat(
        *[
            extract_matches(detector_id, detector)
            for detector_id, detector in enumerate(_DETECTORS)
        ]
    )
    matches = (
        explode_keyed(candidate_docs, digest("text"), all_matches)
        .select("key", "position", "item.*")
        .distinct()
    )

    # Matches are already deduplicated, so each window partition covers a single copy of a text.
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "detector").orderBy("position")
    )
    with_offsets = (
        matches.repartition("key")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    paragraph_index = count_if(col("kind") == "blank_line").over(
        Window.partitionBy("key").orderBy("start")
    )
    candidates = with_offsets.select(
        "key", paragraph_index.alias("scope"), "kind", "role", "start", "end"
    )
    return candidates.where(col("kind") != "blank_line")


def _resolve_findings(candidates: DataFrame, reach: int) -> DataFrame:
    """Collect the strong and the linked candidates for each text `key`.

    The interval join runs as an equi-join on bins of `reach` characters. Each candidate probes the bins around its
    start and end. The bin width bounds the number of candidates per bin, so the cost is linear even for texts with
    dense matches.
    """

    def explode_bins(df: DataFrame, *offsets: int) -> DataFrame:
        bins = [
            floor(col(boundary) / reach) + offset
            for boundary in ("start", "end")
            for offset in offsets
        ]
        return df.withColumn("cell", explode(array_distinct(array(*bins))))

    left = explode_bins(candidates, -1, 0, 1).alias("own")
    right = explode_bins(candidates, 0).alias("other")
    same_bin = [
        col(f"own.{name}") == col(f"other.{name}") for name in ("key", "scope", "cell")
    ]
    distance = greatest(
        col("other.start") - col("own.end"), col("own.start") - col("other.end")
    )
    is_complementary = (col("own.role") == "secret") != (col("other.role") == "secret")
    linked = left.join(
        right, [*same_bin, is_complementary, distance.between(0, reach)], "left_semi"
    )

    key_columns = ["key", "kind", "start", "end"]
    strong = candidates.where(col("kind").isin(*STRONG_KINDS)).select(
        *key_columns, lit(False).alias("linked")
    )
    findings = strong.union(linked.select(*key_columns, lit(True)))
    findings = findings.groupBy(*key_columns).agg(F.max("linked").alias("linked"))
    precedence = array_position(lit([*STRONG_KINDS, *WEAK_KINDS]), col("kind"))
    sortable_finding = struct(
        "start", precedence, struct("kind", "start", "end", "linked").alias("finding")
    )
    return findings.groupBy("key").agg(
        sort_array(collect_list(sortable_finding))["finding"].alias("findings")
    )
