"""Detect and redact credentials in documents using regex and proximity matching.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. High-confidence
matches are always reported. Others are *weak*: forty random characters or a user name are not
enough evidence alone. A weak candidate is reported only if a complementary part occurs within
`max_distance` characters in the same *scope*, which is a paragraph or a config file section. A
secret complements an identifier or an endpoint, and vice versa.

Candidates are paired with an interval join bucketed by character offset, so runtime stays linear
in the number of candidates, even for a document that has very many.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_evaluated_once
from blotter.llm.frames import (
    let,
    row_key,
    isolate_columns,
    checkpoint_and_free_shuffles,
    text_or_empty,
)
from blotter.llm.spans import gaps_between, merge_spans
from blotter.operators.skew import lookup_join

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 300
REDACTION_MARKER = "[REDACTED]"


class Detector(NamedTuple):
    """Detects one `kind` of credential part as the leftmost non-overlapping matches of `pattern`.

    If `check` is set, each match must also match that regex. If `hints` are set, they act as a
    case-insensitive prefilter: only texts containing at least one of them are searched.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    check: str | None = None
    hints: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""
_SERVICE_SCHEMES = "postgres(?:ql)?|mysql|mongodb(?:\\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?|jdbc:[a-z]+"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
        hints=("passw", "secret", "token", "api"),
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", hints=("akia",)),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----",
        hints=("private key-----",),
    ),
    Detector(
        "service_token",
        SECRET,
        r"(?<![A-Za-z0-9])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
        hints=(
            "ghp_",
            "gho_",
            "ghu_",
            "ghs_",
            "ghr_",
            "glpat-",
            "xox",
            "k_live_",
            "aiza",
        ),
    ),
    Detector(
        "url_login",
        SECRET,
        r"(?<=://)[^\s:/@]{1,128}:[^\s/@]{1,256}(?=@)",
        hints=("://",),
    ),
    Detector(
        "random_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,88}+={0,2}(?![A-Za-z0-9+/=])",
        weak=True,
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin|auth|(?:access|account)_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        weak=True,
        hints=(":", "="),
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|account|app|key|user)[_ ]?id)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        weak=True,
        hints=(":", "="),
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:_?name)?|server|endpoint(?:_url)?){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        weak=True,
        hints=(":", "="),
    ),
    Detector(
        "service_url",
        ENDPOINT,
        rf"(?:{_SERVICE_SCHEMES})://{_VALUE_CHAR_PATTERN}+",
        weak=True,
        hints=("://",),
    ),
)
_SCOPE_BREAK = Detector(
    "scope", "scope", r"\n(?=[ \t\r]*+\n|\[[^\n\]]{1,80}\])", hints=("\n",)
)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Scan each full `text` and add `findings`, sorted by `start` and then by detector order.

    Each finding has a `start` and exclusive `end` (zero-based code point offsets), its `detector`
    index, its `kind` and `role`, and whether it is `linked` to another part. Null or empty text
    has no findings. Each row gets its own findings, even if its id is null or duplicated. Empty
    input gives empty output.
    """
    df, restore = isolate_columns(docs, "doc_id", "text")
    keyed = df.withColumn("row_key", row_key())
    finding = F.struct("start", "detector", "end", "kind", "role", "linked")
    findings_by_row = (
        _find_secrets(keyed, detectors, max_distance)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    scanned = lookup_join(keyed, findings_by_row, ["row_key"], "left")
    return restore(
        scanned.withColumn("findings", F.coalesce("findings", F.array())), "findings"
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each finding with `marker`, merging adjacent or overlapping findings first.

    All rows are preserved. Text without findings, including null text, is unchanged.
    """
    df, restore = isolate_columns(docs, "doc_id", "text")
    keyed = df.withColumn("row_key", row_key())
    spans = merge_spans(_find_secrets(keyed, detectors, max_distance))
    redacted = F.array_join(gaps_between(F.split("text", ""), F.col("spans")), marker)
    text = F.when(F.isnull("spans"), F.col("text")).otherwise(redacted)
    return restore(
        lookup_join(keyed, spans, ["row_key"], "left").withColumn("text", text)
    )


def _find_secrets(
    docs: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> DataFrame:
    candidates = checkpoint_and_free_shuffles(_extract_candidates(docs, detectors))
    bucket_width = max_distance + 1
    span_buckets = f"explode(sequence(start div {bucket_width}, end div {bucket_width})) AS stretch"
    nearby_buckets = f"explode(sequence(start div {bucket_width} - 1, end div {bucket_width} + 1)) AS stretch"
    left = candidates.selectExpr("*", span_buckets, f"role = '{SECRET}' AS is_secret")
    right = candidates.selectExpr(
        "row_key",
        "scope",
        nearby_buckets,
        f"role <> '{SECRET}' AS is_secret",
        "start AS other_start",
        "end AS other_end",
    )
    is_near = F.expr(
        f"other_start - end <= {max_distance} AND start - other_end <= {max_distance}"
    )
    return (
        left.join(right, ["row_key", "scope", "stretch", "is_secret"], "left")
        .groupBy(candidates.columns)
        .agg((F.count_if(is_near) > 0).alias("linked"))
        .filter("linked OR NOT weak")
    )


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate match, with its `start`, `end` and `scope`."""
    texts = docs.select("row_key", text_or_empty().alias("text"))
    lowercased = with_columns_evaluated_once(texts, {"lowered": F.lower("text")})
    matches = F.concat(
        *(
            _detector_matches(detector, index)
            for index, detector in enumerate(detectors)
        )
    )
    with_scope_breaks = let(
        matches,
        lambda found: F.when(
            F.size(found) > 0, F.concat(found, _detector_matches(_SCOPE_BREAK, -1))
        ),
    )
    doc_window = Window.partitionBy("row_key")
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row_key", "detector").orderBy("number")
    )
    return (
        lowercased.select("row_key", F.inline(with_scope_breaks))
        .distinct()
        .repartition("row_key")
        .withColumn("end", end.cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope", F.count_if(F.col("detector") < 0).over(doc_window.orderBy("start"))
        )
        .filter("detector >= 0 AND passes")
        .select("row_key", "scope", "start", "end", "detector", "kind", "role", "weak")
    )


def _detector_matches(detector: Detector, detector_index: int) -> Column:
    """Return each match's length and preceding gap length. Their cumulative sum gives offsets."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)

    def extract_matches(gaps: Column) -> Column:
        def build_match_struct(match: Column, match_index: Column) -> Column:
            return F.struct(
                F.lit(detector_index).alias("detector"),
                *(
                    F.lit(getattr(detector, name)).alias(name)
                    for name in ("kind", "role", "weak")
                ),
                match_index.alias("number"),
                F.length(gaps[match_index]).alias("gap"),
                F.length(match).alias("length"),
                match.rlike(detector.check or "").alias("passes"),
            )

        return F.transform(F.regexp_extract_all(text, pattern, 0), build_match_struct)

    passes_prefilter = F.lit(not detector.hints)
    for hint in detector.hints:
        passes_prefilter |= F.col("lowered").contains(hint)
    matches = let(F.split(text, detector.pattern), extract_matches)
    return F.when(passes_prefilter & text.rlike(detector.pattern), matches).otherwise(
        F.array()
    )
