"""Detect license statements in documents using ordered signature rules.

Each text's words are intersected with the signature keywords, so only the few patterns with a
matching keyword are run. Overlapping matches are then resolved. A match is suppressed by an
overlapping match with a higher priority, or by one with the same priority that contains it; exact
ties go to the earlier signature. This keeps "GNU Lesser General Public License" from also being
reported as the GPL. All processing is per row, with no joins or shuffles.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_evaluated_once
from blotter.llm.frames import let, isolate_columns, text_or_empty, split_non_empty
from blotter.llm.license_rules import SIGNATURES, Signature

_NON_WORD_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = "map<string, array<struct<signature int, label string, pattern string, priority int>>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document and add `n_words`, `detections`, `licenses` and `confidence`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each detection
    holds zero-based `start` and exclusive `end` word offsets, the index of its `signature`, its
    `label` and `priority`, and a `suppressed` flag. `licenses` holds the sorted, distinct labels of
    the unsuppressed detections, and `confidence` is their highest priority as a fraction. Null or
    empty text has no words, no detections and confidence 0. Every row, including duplicates, is
    scanned independently and in full. Empty input returns an empty DataFrame.
    """
    df, restore = isolate_columns(docs, "text")
    lowercased = F.translate(text_or_empty(), _UPPER_CASE, _UPPER_CASE.lower())
    words_df = with_columns_evaluated_once(
        df, {"words": split_non_empty(lowercased, _NON_WORD_PATTERN)}
    )
    detections = let(_match_signatures(F.col("words"), signatures), _with_suppression)
    scanned_df = with_columns_evaluated_once(
        words_df, {"n_words": F.size("words").cast("long"), "detections": detections}
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    summary_columns = {
        "licenses": F.sort_array(F.array_distinct(unsuppressed.label)),
        "confidence": F.coalesce(F.array_max(unsuppressed.priority), F.lit(0)) / 100,
    }
    return restore(
        scanned_df.withColumns(summary_columns),
        "n_words",
        "detections",
        *summary_columns,
    )


def _match_signatures(words: Column, signatures: Sequence[Signature]) -> Column:
    rules_by_keyword = defaultdict(list)
    for index, (label, keyword, pattern, priority) in enumerate(signatures):
        bounded_pattern = f"(?<![^ ])(?:{pattern})(?![^ ])"
        rules_by_keyword[keyword].append(
            {
                "signature": index,
                "label": label,
                "pattern": bounded_pattern,
                "priority": priority,
            }
        )
    rules_map = F.from_json(F.lit(json.dumps(rules_by_keyword)), _RULES_SCHEMA)

    def match_candidate_rules(keywords: Column) -> Column:
        rules = F.flatten(F.transform(keywords, lambda keyword: rules_map[keyword]))

        def find_matches(text: Column) -> Column:
            matched_rules = F.filter(rules, lambda rule: F.rlike(text, rule.pattern))
            return F.flatten(
                F.transform(matched_rules, lambda rule: _places(text, rule))
            )

        matches = let(F.concat_ws(" ", words), find_matches)
        return F.when(F.size(keywords) > 0, F.sort_array(matches)).otherwise(F.array())

    return let(F.array_intersect(words, F.map_keys(rules_map)), match_candidate_rules)


def _places(text: Column, rule: Column) -> Column:
    """Find each match's word span by marking it with angle brackets, which no word contains."""

    def extract_spans(words: Column) -> Column:
        starts = F.transform(
            words, lambda word, index: F.when(word.startswith("<"), index)
        )
        ends = F.transform(
            words, lambda word, index: F.when(word.endswith(">"), index + 1)
        )
        rule_fields = [
            rule[name].alias(name) for name in ("signature", "label", "priority")
        ]
        return F.zip_with(
            F.array_compact(starts),
            F.array_compact(ends),
            lambda start, end: F.struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    return let(
        F.split(F.regexp_replace(text, rule.pattern, F.lit("<$0>")), " "), extract_spans
    )


def _with_suppression(matches: Column) -> Column:
    """Flag suppressed matches. `matches` is sorted by start, so only nearby ones are compared."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.start < match.end) & (match.start < other.end)
        contains = (other.start <= match.start) & (match.end <= other.end)
        is_longer = other.end - other.start > match.end - match.start
        wins_tie = contains & (is_longer | (other.signature < match.signature))
        return F.when(other.priority == match.priority, wins_tie).otherwise(
            overlaps & (other.priority > match.priority)
        )

    def suppress_within_radius(radius: Column) -> Column:
        def flag_match(match: Column, index: Column) -> Column:
            nearby = F.slice(
                matches, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return match.withField(
                "suppressed", F.exists(nearby, lambda other: suppresses(other, match))
            )

        return F.transform(matches, flag_match)

    max_length = F.array_max(
        F.transform(matches, lambda match: match.end - match.start)
    )
    return let(
        max_length * F.size(F.array_distinct(matches.signature)), suppress_within_radius
    )
