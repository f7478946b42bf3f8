"""Detect license names and notices in text using n-gram matching and diagonal voting.

Each word trigram is hashed and joined to an index of its positions in the templates. Each match
votes for a diagonal: the document position minus the template position. An exact notice puts all
its votes on one diagonal, while an inserted or deleted word shifts the remaining votes to a nearby
one, so nearby diagonals are merged. Spans with enough votes are verified against the template text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hcplens.llm.documents import (
    KEY,
    select_with_key,
    select_key_and_text,
    let,
    split_words,
    text,
    window_hashes,
)
from hcplens.llm.license_templates import standard_templates
from hcplens.operators.joins import (
    is_broadcastable,
    lookup_join,
    pick,
    broadcast_or_skew_join,
)
from hcplens.workspace import materialise_as_table

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WINDOW_WORDS = 3
# Shorter templates are license names and must match exactly, since one word can change the license.
NOTICE_WORDS = 10
# Maximum gap between consecutive diagonals that are merged into one notice match.
MAX_SHIFT = 8
MIN_VOTE_SHARE = 0.25


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``spans``, sorted by position, for each input row.

    ``templates`` has the columns ``template`` (its name), ``label`` and ``text``, and defaults to
    common public licenses. Matching ignores case and ASCII punctuation. Each span has a zero-based
    ``first_word``, an exclusive ``end_word``, the ``template`` and ``label``, and a ``similarity``
    of one minus the normalised edit distance. Spans from different templates may overlap.

    Null and empty texts have no words or spans, and templates without words never match. Duplicate
    rows are counted once in voting and get the same spans.
    """
    if templates is None:
        templates = standard_templates(docs.sparkSession)
    tokenized_templates = materialise_as_table(_prepare_templates(templates))
    candidates = materialise_as_table(
        _find_candidate_spans(_match_windows(docs, tokenized_templates))
    )
    spans = _verify_spans(docs, candidates, tokenized_templates, min_similarity)
    word_counts = select_with_key(
        docs, F.size(_tokenize()).cast("long").alias("n_words")
    )
    return lookup_join(word_counts, spans, KEY, "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _tokenize() -> Column:
    """Split text into words, using Unicode lowercasing so that templates work in any language."""
    return split_words(F.lower(text()), SEPARATORS)


def _prepare_templates(templates: DataFrame) -> DataFrame:
    """Tokenize and deduplicate templates, adding an id, word count and window ``width``."""
    return (
        templates.select("template", "label", _tokenize().alias("words"))
        .distinct()
        .withColumn("template_id", F.xxhash64("template", "label", "words"))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least("length", F.lit(WINDOW_WORDS)))
        .filter("length > 0")
    )


def _match_windows(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Join document windows to template windows by hash, returning the position in each."""
    widths = [row.width for row in templates.select("width").distinct().collect()] or [
        WINDOW_WORDS
    ]

    def hash_windows(words: Column) -> Column:
        return F.array(*(window_hashes(words, width) for width in widths))

    width_index = F.array_position(F.lit(widths), F.col("width")).cast("int")
    template_hashes = F.element_at(let(F.col("words"), hash_windows), width_index)
    index = materialise_as_table(
        templates.select(
            "template_id",
            "length",
            F.posexplode(template_hashes).alias("offset", "hash"),
        )
        .groupBy("template_id", "length", "hash")
        .agg(F.min("offset").alias("offset"), F.count("*").alias("uses"))
        # Windows repeated within a template would vote for spurious diagonals.
        .filter("uses = 1 OR offset = 0")
        .withColumn("voters", F.count("*").over(Window.partitionBy("template_id")))
    )
    return (
        select_key_and_text(docs)
        .select(*KEY, F.explode(let(_tokenize(), hash_windows)).alias("hashes"))
        .select(*KEY, F.posexplode("hashes").alias("place", "hash"))
        .join(F.broadcast(index) if is_broadcastable(index) else index, "hash")
    )


def _find_candidate_spans(matches: DataFrame) -> DataFrame:
    """Collect the spans that meet the vote threshold into a ``proposals`` array per document."""
    group_cols = [*KEY, "template_id", "length", "voters"]
    is_notice = F.col("length") >= NOTICE_WORDS
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    is_neighbour = is_notice & (shift <= MAX_SHIFT)
    first_word = F.greatest(F.min_by("diagonal", "first_place"), F.lit(0))
    end_word = F.max_by("diagonal", "last_place") + F.col("length")
    return (
        matches.groupBy(
            *group_cols, (F.col("place") - F.col("offset")).alias("diagonal")
        )
        .agg(
            F.size(F.collect_set("offset")).alias("votes"),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
        )
        .repartition(*KEY)
        .withColumn("opens_band", F.when(is_neighbour, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(
            F.sum("votes").alias("votes"),
            first_word.alias("first_word"),
            end_word.alias("end_word"),
        )
        .filter(
            F.col("votes")
            >= F.col("voters") * F.when(is_notice, MIN_VOTE_SHARE).otherwise(1)
        )
        .groupBy(*KEY)
        .agg(
            F.collect_list(F.struct("template_id", "first_word", "end_word")).alias(
                "proposals"
            )
        )
    )


def _verify_spans(
    docs: DataFrame, candidates: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each document's candidate ``spans`` that meet the template similarity threshold."""

    def extract_spans(words: Column) -> Column:
        def attach_words(span: Column) -> Column:
            span_words = F.slice(
                words, span.first_word + 1, span.end_word - span.first_word
            )
            return span.dropFields("end_word").withField("found", span_words)

        return F.transform("proposals", attach_words)

    extracted_spans = (
        pick(select_key_and_text(docs), candidates, KEY)
        .select(*KEY, F.inline(let(_tokenize(), extract_spans)))
        .withColumn("end_word", F.col("first_word") + F.size("found"))
    )
    span_text = F.array_join("found", " ")
    template_text = F.array_join("words", " ")
    distance = F.levenshtein(span_text, template_text) / F.greatest(
        F.length(span_text), F.length(template_text)
    )
    threshold = F.when(F.col("length") >= NOTICE_WORDS, min_similarity).otherwise(1.0)
    span = F.struct("first_word", "end_word", "template", "label", "similarity")
    return (
        broadcast_or_skew_join(extracted_spans, templates, ["template_id"])
        .withColumn(
            "similarity",
            F.when(span_text == template_text, 1.0).otherwise(1 - distance),
        )
        .groupBy(*KEY)
        .agg(
            F.collect_set(F.when(F.col("similarity") >= threshold, span)).alias("spans")
        )
        .withColumn("spans", F.sort_array("spans"))
    )
