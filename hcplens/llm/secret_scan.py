"""Detect credentials in text using known patterns and randomness tests.

Matches of known patterns are always reported. Every long run of key characters is also a
candidate, and is dismissed only if the tests in `hcplens.llm.randomness` find it non-random. False
discovery rate control limits the fraction of dismissed strings that are truly random. A run that
fits no encoding, such as a key in a path, is evaluated on its maximal substrings that do.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hcplens.llm.documents import doc_id, let, with_row_id, text
from hcplens.llm.randomness import mark_structured, run_randomness_tests


class SecretPattern(NamedTuple):
    """A regex for one kind of secret.

    Capture ``group`` holds the secret. It must end the match and be at least ``min_length`` long.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}")
PATTERNS = (*KNOWN_PATTERNS, CANDIDATE_PATTERN)
# Candidates in base64 and base64url. Every other encoding's alphabet is a subset of both.
ENCODED_SUBSTRING_REGEXES = ("[A-Za-z0-9+/]{20,}", "[A-Za-z0-9_-]{20,}")


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each row of ``docs``.

    Spans are sorted by start, then by `PATTERNS` order. Each has a ``kind`` and zero-based code
    point offsets ``start`` and ``end`` (exclusive). Spans of kind ``random`` also have an
    ``encoding`` and ``p_value``. Only spans of different kinds can overlap. Null and empty texts
    have no spans. Duplicate strings count once for false discovery rate control. The secret values
    are never stored.

    Overlapping random substrings merge into one span with the encoding and p-value of the longest.

    For an assignment, the span covers the value, which is the part to redact. With
    ``whole_matches`` it starts at the key name instead.
    """
    match_arrays = (
        _find_matches(index, pattern, whole_matches)
        for index, pattern in enumerate(PATTERNS)
    )
    doc_matches = with_row_id(
        docs.select(doc_id(), F.concat(*match_arrays).alias("matches"))
    )
    classified_matches = mark_structured(
        doc_matches.select("row_id", "doc_id", F.inline_outer("matches")),
        false_discovery_rate,
    )

    end_offset = F.sum("advance").over(
        Window.partitionBy("row_id", "order").orderBy("place")
    )
    looks_random = F.col("encoding").isNotNull() & ~F.col("structured")
    is_secret = F.col("long_enough") & (
        (F.col("kind") != CANDIDATE_PATTERN.kind) | looks_random
    )
    with_offsets = classified_matches.repartition("row_id").withColumns(
        {"end": end_offset, "is_secret": is_secret}
    )
    span = F.struct(
        "start", "order", "end", "kind", "longest.encoding", "longest.p_value"
    )
    sorted_spans = F.sort_array(F.collect_list(F.when(F.col("is_secret"), span)))
    return (
        _merge_overlapping_matches(
            with_offsets.withColumn("start", F.col("end") - F.col("length"))
        )
        .groupBy("row_id", "doc_id")
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("order")).alias(
                "spans"
            )
        )
        .drop("row_id")
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches with the same kind and ``is_secret``, recording the ``longest``."""
    group_cols = ["row_id", "doc_id", "order", "kind", "is_secret"]
    window = Window.partitionBy(*group_cols).orderBy("start", "place")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    longest = F.max(F.struct("length", "p_value", "encoding"))
    return (
        matches.withColumn("is_apart", F.col("start") >= prev_max_end)
        .withColumn("span", F.count_if("is_apart").over(window))
        .groupBy(*group_cols, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            longest.alias("longest"),
        )
    )


def _find_matches(
    pattern_index: int, pattern: SecretPattern, whole_matches: bool
) -> Column:
    """Return a struct per match, with its end offset relative to the previous match's end."""

    def evaluate_match(match: Column, match_index: Column) -> Column:
        value = match["value"]
        secret = (
            F.regexp_extract(value, pattern.regex, pattern.group)
            if pattern.group
            else value
        )

        def build_struct(test_results: Column) -> Column:
            return F.struct(
                F.lit(pattern_index).alias("order"),
                F.lit(pattern.kind).alias("kind"),
                match_index.alias("place"),
                match.advance.alias("advance"),
                F.length(value if whole_matches else secret).alias("length"),
                (F.length(secret) >= pattern.min_length).alias("long_enough"),
                F.when(test_results.isNotNull(), F.xxhash64(value)).alias("value_hash"),
                test_results.encoding.alias("encoding"),
                test_results.p_value.alias("p_value"),
            )

        null_results = F.lit(None).cast("struct<encoding: string, p_value: double>")
        return let(
            (
                run_randomness_tests(value)
                if pattern is CANDIDATE_PATTERN
                else null_results
            ),
            build_struct,
        )

    matches = _locate_matches(text(), pattern.regex)
    if pattern is CANDIDATE_PATTERN:
        matches = F.flatten(F.transform(matches, _with_encoded_substrings))
    return F.transform(matches, evaluate_match)


def _locate_matches(source: Column, regex: str) -> Column:
    """Return the ``value`` and delta-encoded end offset (``advance``) of each match."""
    through_next_match = rf"(?s)\G.*?(?:{regex})"

    def add_offsets(values: Column) -> Column:
        segments = F.regexp_extract_all(source, F.lit(through_next_match), 0)
        return F.zip_with(
            values,
            F.when(F.size(values) > 0, segments).otherwise(values),
            lambda value, segment: F.struct(
                value.alias("value"), F.length(segment).alias("advance")
            ),
        )

    return let(F.regexp_extract_all(source, F.lit(regex), 0), add_offsets)


def _with_encoded_substrings(run: Column) -> Column:
    """Return ``run``, followed by its `ENCODED_SUBSTRING_REGEXES` matches if it fits no encoding.

    Each encoding's substrings are wrapped in empty placeholder entries that rewind the running
    offset to the start of the run and then restore it to the end.
    """
    value = run["value"]

    def shift_offset(delta: Column) -> Column:
        return F.array(F.struct(F.lit("").alias("value"), delta.alias("advance")))

    def wrap_with_shifts(substrings: Column) -> Column:
        remaining_chars = F.aggregate(
            substrings, F.length(value), lambda acc, x: acc - x.advance
        )
        return F.concat(
            shift_offset(-F.length(value)), substrings, shift_offset(remaining_chars)
        )

    substring_arrays = (
        let(_locate_matches(value, regex), wrap_with_shifts)
        for regex in ENCODED_SUBSTRING_REGEXES
    )
    is_mixed = value.rlike("[+/]") & value.rlike("[-_]")
    return F.when(is_mixed, F.concat(F.array(run), *substring_arrays)).otherwise(
        F.array(run)
    )
