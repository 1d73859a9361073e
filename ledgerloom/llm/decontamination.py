"""Detect benchmark contamination, including copies with substituted numbers, names or units.

Documents and benchmark items are normalized to templates that replace those words with typed
placeholders. Sliding windows over the templates are joined by hash. A match requires a consistent
placeholder mapping: equal values in the item are equal in the document, and distinct values stay
distinct. Only DataFrame operations are used, and full texts are never shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.bitmaps import bloom_semi_join
from ledgerloom.llm.corpus import select_texts_with_id, text_or_empty, exclude_documents
from ledgerloom.llm.joins import salted_join
from ledgerloom.sources.scratch import materialize

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, weight, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ dollar dollars euro euros cent cents yen
    % percent ° degree degrees
""".split()
# Common English sentence openers, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    the an this that these those each every all some there it he she they we you his her their its
    how what which who whose when where why if then after before while and but or so
    in on at of for from to by with as is are was were do does did can will
""".split()

_WORD = r"[0-9]+(?:[.,][0-9]+){0,6}|[\p{L}\p{M}]+|[\p{N}\p{Sc}%°]"
_PLACEHOLDERS = ["<number>", "<unit>", "<name>"]
_ANCHOR_WORDS = 5
_MAX_BROADCAST_WINDOWS = 200_000
# Gives a Bloom filter false positive rate of 1 in 2,700 for ten million benchmark windows.
_PREFILTER_BITMAPS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_words: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per document with its best match in ``benchmark`` (``item_id``, ``text``).

    ``matched_words`` counts the item's words covered by matching windows of ``window_words`` words.
    A document is ``contaminated`` if that count reaches ``min_words`` or covers an entire shorter
    item. ``n_items`` counts such items, and ``reparameterised`` indicates that the best match has
    substituted placeholder values. ``item_id`` is null if no window matches.

    Matching ignores punctuation, whitespace and conversion to all uppercase or all lowercase. A
    window may contain any number of placeholders. Because any numeric table matches a run of
    placeholders, substituted values count only if the occurrence also has a verbatim window, half
    a window's worth of literal (non-placeholder) words, or a full template match with at least one
    literal word.

    Consistency is the fraction of placeholder bindings that are one-to-one. Items under five words
    are too common to indicate contamination and never match, nor do null or empty texts. Texts are
    not truncated, ties go to the smaller ``item_id``, duplicate rows count once, and documents with
    a null id are excluded.
    """
    if window_words < _ANCHOR_WORDS:
        raise ValueError(f"A window needs at least {_ANCHOR_WORDS} words.")
    texts = select_texts_with_id(docs)
    matches = _find_matching_windows(texts, benchmark, window_words)
    matches = _add_placeholder_only_windows(matches, texts, benchmark, window_words)
    match_stats = _aggregate_matches(matches, min_consistency)

    is_contaminated = F.col("matched_words") >= F.least(F.lit(min_words), "item_words")
    rank = F.struct(
        is_contaminated, "matched_words", F.bitwise_not("item_id"), "reparameterised"
    )
    doc_stats = match_stats.groupBy("doc_id").agg(
        F.count_if(is_contaminated).alias("n_items"),
        F.max_by(F.struct("item_id", "matched_words", "reparameterised"), rank).alias(
            "best"
        ),
    )
    n_items = F.coalesce("n_items", F.lit(0))
    docs_with_stats = (
        texts.select("doc_id").distinct().join(doc_stats, "doc_id", "left")
    )
    return docs_with_stats.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.item_id",
        F.coalesce("best.matched_words", F.lit(0)).alias("matched_words"),
        ((n_items > 0) & F.col("best.reparameterised")).alias("reparameterised"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    flagged = find_contamination(docs, benchmark, **settings).filter("contaminated")
    return exclude_documents(docs, flagged)


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercased ``words`` and a ``template`` array of the same length."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        is_number = (word >= "0") & (word < ":") | word.isin(NUMBER_WORDS)
        is_name = (
            (raw_word != word)
            & (raw_word != F.upper(raw_word))
            & ~word.isin(SENTENCE_OPENERS)
        )
        return (
            F.when(is_number, "<number>")
            .when(word.isin(UNITS), "<unit>")
            .when(is_name, "<name>")
            .otherwise(word)
        )

    return (
        texts.withColumn("written", F.regexp_extract_all("text", F.lit(_WORD), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "words", to_template_token))
        .drop("text", "written")
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build the sliding windows of each distinct item, with and without name placeholders.

    The second variant matches case-normalized copies, in which names cannot be detected.
    """
    items = benchmark.groupBy(text_or_empty().alias("text"))
    items = items.agg(F.min("item_id").cast("long").alias("item_id"))
    items = with_template(items.withColumn("item_key", F.xxhash64("text")))
    caseless_template = F.zip_with(
        "template",
        "words",
        lambda token, word: F.when(token == "<name>", word).otherwise(token),
    )
    width = F.least(F.lit(window_words), F.size("words"))
    variants = items.withColumn(
        "template", F.explode(F.array("template", caseless_template))
    )
    positions = _explode_positions(variants, F.greatest(width, F.lit(_ANCHOR_WORDS)))
    windows = _explode_anchors(positions, [width]).select(
        "anchor",
        "item_key",
        "item_id",
        F.size("words").alias("item_words"),
        F.col("position").alias("item_position"),
        F.slice("template", F.col("position") + 1, width).alias("item_template"),
        F.slice("words", F.col("position") + 1, width).alias("item_window"),
    )
    return windows.distinct()


def _explode_anchors(positions: DataFrame, widths: Sequence[Column | int]) -> DataFrame:
    """Explode each position into hashed ``anchor`` join keys; matching windows share at least one.

    Hashing the first five lowercased words finds verbatim copies regardless of case. Hashing the
    first five template tokens finds copies with substituted values. If those tokens are nearly all
    placeholders, the window's full template is hashed instead, once per item window size in
    ``widths``. Placeholder-only templates are not used as anchors, since every numeric table would
    join with every other; see `_add_placeholder_only_windows`.
    """
    tokens, words = (
        [F.get(name, F.col("position") + offset) for offset in range(_ANCHOR_WORDS)]
        for name in ("template", "words")
    )
    n_placeholders = reduce(
        add, (_is_placeholder(token).cast("int") for token in tokens)
    )
    # Number of template tokens per anchor; 0 means hash the words instead. With no placeholders,
    # the first five tokens equal the words, so a single anchor covers both.
    spans = (
        F.when(F.col("slots") == 0, F.array(F.lit(0)))
        .when(
            F.col("slots") < _ANCHOR_WORDS - 1, F.array(F.lit(0), F.lit(_ANCHOR_WORDS))
        )
        .otherwise(F.array(F.lit(0), *map(F.lit, widths)))
    )
    span_tokens = F.slice("template", F.col("position") + 1, F.col("span"))
    has_literals = F.size(F.array_except(span_tokens, F.lit(_PLACEHOLDERS))) > 0
    anchor = F.when(F.col("span") == 0, F.xxhash64(*words)).when(
        (F.col("position") + F.col("span") <= F.size("template"))
        & ((F.col("slots") < _ANCHOR_WORDS) | has_literals),
        F.xxhash64(span_tokens),
    )
    return (
        positions.withColumn("slots", n_placeholders)
        .withColumn("span", F.explode(spans))
        # Use explode so the anchor is evaluated once instead of in every filter that references it.
        .withColumn("anchor", F.explode(F.array(anchor)))
        .filter(F.col("anchor").isNotNull())
        .drop("slots", "span")
    )


def _explode_positions(templates: DataFrame, width: Column) -> DataFrame:
    """Return one row per start ``position`` of a window of ``width`` words."""
    last_start = F.size("template") - width
    positions = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    return templates.withColumn("position", positions)


def _build_document_windows(
    positions: DataFrame, window_words: int, *kept: str
) -> DataFrame:
    return positions.select(
        "doc_id",
        *kept,
        "position",
        F.slice("template", F.col("position") + 1, window_words).alias("template"),
        F.slice("words", F.col("position") + 1, window_words).alias("window"),
    )


def _join_on_anchors(
    texts: DataFrame, item_windows: DataFrame, window_words: int
) -> DataFrame:
    """Join document windows to item windows on ``anchor``.

    A small benchmark is broadcast. For a larger one, candidate windows are materialized and the
    join is salted to handle skew, since a large share of documents may quote the same item.
    """
    positions = _explode_positions(with_template(texts), F.lit(_ANCHOR_WORDS))
    doc_anchors = _explode_anchors(positions, range(_ANCHOR_WORDS, window_words + 1))

    def build_candidates(n_bitmaps: int) -> DataFrame:
        prefiltered = bloom_semi_join(doc_anchors, item_windows, ["anchor"], n_bitmaps)
        return _build_document_windows(prefiltered, window_words, "anchor")

    if item_windows.count() <= _MAX_BROADCAST_WINDOWS:
        return build_candidates(n_bitmaps=1).join(F.broadcast(item_windows), "anchor")
    candidates = materialize(build_candidates(_PREFILTER_BITMAPS), "candidate-windows")
    return salted_join(candidates, item_windows, ["anchor"], spread_by="doc_id")


def _join_on_shifts(
    texts: DataFrame, item_windows: DataFrame, matches: DataFrame, window_words: int
) -> DataFrame:
    """Join item windows to document windows, aligned by the offset of each existing match."""
    occurrences = matches.select("doc_id", "item_key", "shift").distinct()
    targets = salted_join(occurrences, item_windows, ["item_key"], spread_by="doc_id")
    targets = targets.withColumn("position", F.col("shift") + F.col("item_position"))
    targets = materialize(targets.drop("anchor", "shift"), "wanted-windows")
    templates = with_template(bloom_semi_join(texts, targets, ["doc_id"]))
    join_keys = ["doc_id", "position"]
    prefiltered = bloom_semi_join(
        _explode_positions(templates, F.lit(_ANCHOR_WORDS)), targets, join_keys
    )
    return _build_document_windows(prefiltered, window_words).join(targets, join_keys)


def _find_matching_windows(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return window pairs that share an anchor and have equal words or equal templates."""
    item_windows = materialize(
        _build_item_windows(benchmark, window_words), "benchmark-windows"
    )
    return _verify_candidates(_join_on_anchors(texts, item_windows, window_words))


def _add_placeholder_only_windows(
    matches: DataFrame, texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Extend each occurrence with its placeholder-only windows, which have no template anchor."""
    windows = _build_item_windows(benchmark, window_words).filter(
        F.forall("item_template", _is_placeholder)
    )
    windows = materialize(windows, "common-windows")
    if windows.isEmpty():
        return matches
    matches = materialize(matches, "matching-windows")
    return matches.union(
        _verify_candidates(_join_on_shifts(texts, windows, matches, window_words))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Filter candidate pairs to verbatim or template matches.

    ``bindings`` pairs the item word with the document word at each placeholder. ``wording`` holds
    the positions of the window's literal words within the item.
    """
    width = F.size("item_template")
    is_verbatim = F.slice("window", 1, width) == F.col("item_window")
    pairs = F.arrays_zip("item_template", "item_window", "window")
    bindings = F.filter(pairs, lambda pair: _is_placeholder(pair["item_template"]))
    matches_template = F.slice("template", 1, width) == F.col("item_template")
    literal_positions = F.transform(
        "item_template",
        lambda token, i: F.when(~_is_placeholder(token), F.col("item_position") + i),
    )
    return candidates.filter(is_verbatim | matches_template).select(
        "doc_id",
        "item_key",
        "item_id",
        "item_words",
        width.alias("width"),
        "item_position",
        (F.col("position") - F.col("item_position")).alias("shift"),
        is_verbatim.alias("is_verbatim"),
        bindings.alias("bindings"),
        F.array_compact(literal_positions).alias("wording"),
    )


def _aggregate_matches(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Count matched words per document and item. Array sizes are bounded by the item's length.

    Windows with the same offset (``shift``) form one occurrence of the item. If its placeholder
    bindings are inconsistent or too few literal words match, only its verbatim windows count.
    """

    def count_covered_words(starts: Column) -> Column:
        covered = F.transform(
            starts, lambda start: F.sequence(start, start + F.col("width") - 1)
        )
        return F.size(F.array_distinct(F.flatten(covered)))

    group_keys = ["doc_id", "item_key", "item_id", "item_words", "width"]
    occurrences = matches.groupBy(*group_keys, "shift").agg(
        F.collect_set("item_position").alias("starts"),
        F.collect_set(F.when(F.col("is_verbatim"), F.col("item_position"))).alias(
            "verbatim"
        ),
        F.array_distinct(F.flatten(F.collect_set("bindings"))).alias("bindings"),
        F.size(F.array_distinct(F.flatten(F.collect_set("wording")))).alias(
            "ordinary_words"
        ),
    )
    is_full_match = count_covered_words(F.col("starts")) == F.col("item_words")
    has_literal_overlap = (
        (F.size("verbatim") > 0)
        | (2 * F.col("ordinary_words") >= F.col("width"))
        | is_full_match & (F.col("ordinary_words") > 0)
    )
    n_one_to_one = F.least(
        F.size(F.array_distinct("bindings.item_window")),
        F.size(F.array_distinct("bindings.window")),
    )
    is_consistent = n_one_to_one >= min_consistency * F.size("bindings")
    is_valid = is_consistent & has_literal_overlap
    windows = occurrences.select(
        *group_keys,
        (is_valid & (F.size("verbatim") < F.size("starts"))).alias("reparameterised"),
        F.explode(F.when(is_valid, F.col("starts")).otherwise(F.col("verbatim"))).alias(
            "at"
        ),
    )
    return windows.groupBy(*group_keys).agg(
        count_covered_words(F.collect_set("at")).alias("matched_words"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")
