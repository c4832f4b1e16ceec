"""Detect licence text in documents by the Dice coefficient of word bigrams, using only built-in Spark functions."""

from collections.abc import Callable, Sequence
from operator import eq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_repeat,
    arrays_overlap,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.corpus import select_texts
from shoptrail.llm.licence_templates import TEMPLATES

MAX_TEMPLATE_CHARACTERS = 16 << 20

# Growth factor of the logarithmic size buckets used as the join key.
_SIZE_BUCKET_RATIO = 1.2

# Larger than any possible array index of a line or paragraph.
_END_SENTINEL = (1 << 31) - 1


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least_percent: int = 80,
) -> DataFrame:
    """Return each ``doc_id`` with its best-matching ``licence``, the ``dice`` score and all matched ``licences``.

    Each passage (a line, a paragraph or the full text) is compared with ``templates``, a sequence of (licence, text)
    pairs. Both are reduced to their distinct bigrams of lowercased alphanumeric words. They match if their Dice
    coefficient is at least ``least_percent`` / 100, which is only possible for templates of a similar size. Only
    the best match per passage is kept. Ties go to the longer template, then to the licence name that sorts last.

    To find licence text embedded in other text, each template is also compared with every sliding window of the
    same word count, across line and paragraph breaks. Similar templates match at the same position, so a window is
    suppressed if an overlapping passage or higher-scoring window matched a similar template.

    Documents with no match, including null or empty ones, get a null licence and an empty list. Rows with the same
    id, including a null id, are treated as one document. The templates are broadcast, so their total length is
    limited to ``MAX_TEMPLATE_CHARACTERS``.
    """
    if not 0 < least_percent <= 100:
        raise ValueError(
            f"least_percent lies between 1 and 100, not at {least_percent}"
        )
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARACTERS} characters; scan for them in parts"
        )
    templates_df = _prepare_templates(docs.sparkSession, templates, least_percent)
    tokenized_docs = _split_paragraphs(select_texts(docs))
    # A template's character count is an upper bound on its word count.
    max_width = max((len(text) for _, text in templates), default=0)
    matches = _match_passages(tokenized_docs, templates_df, least_percent).unionByName(
        _select_best_windows(
            _match_windows(tokenized_docs, templates_df, least_percent), max_width
        ),
        allowMissingColumns=True,
    )
    extra_windows = F.filter(
        "windows",
        lambda window: ~exists(
            "passages", lambda passage: _passage_explains_window(passage, window)
        ),
    )
    return (
        matches.groupBy("doc_id")
        .agg(
            collect_list("passage").alias("passages"),
            collect_list("window").alias("windows"),
        )
        .select("doc_id", concat("passages", extra_windows)["match"].alias("matches"))
        .select(
            "doc_id",
            array_max("matches").alias("best"),
            array_distinct("matches.licence").alias("licences"),
        )
        .select(
            "doc_id",
            "best.licence",
            "best.dice",
            sort_array("licences").alias("licences"),
        )
    )


def _match_passages(
    tokenized_docs: DataFrame, templates_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return the best match per passage as ``passage``, collapsing a document's unmatched passages into one null."""
    size_buckets = sequence(_size_bucket(col("smallest")), _size_bucket(col("largest")))
    size = F.size("bigrams")
    size_in_range = (_size_bucket(size) == col("size_class")) & size.between(
        col("smallest"), col("largest")
    )
    # Prefix filter: a passage with none of the template's leading bigrams cannot reach the threshold.
    join_condition = size_in_range & arrays_overlap("bigrams", "probes")
    candidates = _build_passages(tokenized_docs).join(
        broadcast(templates_df.withColumn("size_class", explode(size_buckets))),
        join_condition,
        "left",
    )
    return (
        candidates.select("doc_id", _match_result(min_percent).alias("finding"))
        .groupBy("doc_id", "finding.text_id", "finding.first_line", "finding.last_line")
        .agg(F.max("finding").alias("passage"))
        .select("doc_id", "passage")
    )


def _match_windows(
    tokenized_docs: DataFrame, templates_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``start``, ``end`` and ``finding`` for each window that matches a template. May contain duplicates."""

    def word_line_positions(lines: Column, paragraph_idx: Column) -> Column:
        return flatten(
            transform(
                lines,
                lambda words, i: array_repeat(
                    _line_position(paragraph_idx, i), F.size(words)
                ),
            )
        )

    words = flatten(flatten("paragraphs")).alias("words")
    lines = flatten(transform("paragraphs", word_line_positions)).alias("lines")
    hits = (
        tokenized_docs.select("doc_id", "text_id", words, lines)
        .select("doc_id", "text_id", "lines", _bigram_hashes("words").alias("pairs"))
        .select("*", posexplode_outer("pairs").alias("hit", "probe"))
        .join(broadcast(templates_df.withColumn("probe", explode("probes"))), "probe")
        .where(
            "size(array_intersect(slice(pairs, greatest(hit + 2 - width, 1), 2 * width), template)) >= smallest"
        )
    )
    # Deduplicate nearby hits into one text segment that covers every window around them.
    segments = (
        hits.withColumn("skipped", expr("greatest(hit - hit % width - width, 0)"))
        .withColumns(
            {
                name: expr(f"slice({name}, skipped + 1, 3 * width)")
                for name in ("pairs", "lines")
            }
        )
        .select(
            "doc_id",
            "text_id",
            "licence",
            "template",
            "template_size",
            "width",
            "skipped",
            "pairs",
            "lines",
        )
        .distinct()
    )
    matched_windows = (
        segments.selectExpr(
            "*", "explode(sequence(1, greatest(size(lines) - width, 1))) AS at"
        )
        .where("at + width <= size(lines)")
        .withColumn("bigrams", expr("array_distinct(slice(pairs, at, width))"))
        .where(_meets_dice_threshold(min_percent))
    )
    # A slightly misaligned window still matches, so trim it to the shared bigrams to exclude adjacent words.
    return (
        matched_windows.withColumn(
            "shared",
            expr(
                "transform(slice(pairs, at, width), p -> array_contains(template, p))"
            ),
        )
        .withColumn("first", expr("int(at + array_position(shared, true) - 1)"))
        .withColumn(
            "last", expr("int(at + width + 1 - array_position(reverse(shared), true))")
        )
        .withColumns(
            {
                f"{bound}_line": element_at("lines", col(bound))
                for bound in ("first", "last")
            }
        )
        .withColumn("finding", _match_result(min_percent))
        .selectExpr(
            "doc_id",
            "text_id",
            "skipped + first AS start",
            "skipped + last AS end",
            "finding",
        )
    )


def _select_best_windows(windows: DataFrame, max_width: int) -> DataFrame:
    """Apply non-maximum suppression to overlapping windows. No window may be wider than ``max_width``.

    The score weights the Dice coefficient by the number of shared bigrams, so that a long match with a typo
    outranks an exact match on only part of it.
    """
    score = struct(
        expr("finding.overlap * finding.match.dice AS weight"), "finding.match"
    )
    window_spec = (
        Window.partitionBy("doc_id", "text_id")
        .orderBy("start")
        .rangeBetween(-max_width, max_width)
    )

    def suppress_overlaps(
        df: DataFrame, templates_conflict: Callable[[Column, Column], Column]
    ) -> DataFrame:
        def suppresses_current(neighbour: Column) -> Column:
            overlaps = (neighbour["start"] <= col("end")) & (
                col("start") <= neighbour["end"]
            )
            return (
                overlaps
                & (neighbour["merit"] > col("merit"))
                & templates_conflict(neighbour["template"], col("finding.template"))
            )

        neighbours = collect_list(
            struct("start", "end", "merit", "finding.template")
        ).over(window_spec)
        return (
            df.withColumn("rivals", neighbours)
            .where(~exists("rivals", suppresses_current))
            .drop("rivals")
        )

    # Suppress within each template first, so that a misaligned window cannot suppress an adjacent notice.
    best_per_template = suppress_overlaps(windows.withColumn("merit", score), eq)
    return suppress_overlaps(best_per_template, _are_similar).select(
        "doc_id", col("finding").alias("window")
    )


def _overlap_and_sizes() -> tuple[Column, Column]:
    return F.size(array_intersect("bigrams", "template")).cast("bigint"), F.size(
        "bigrams"
    ) + col("template_size")


def _meets_dice_threshold(min_percent: int) -> Column:
    overlap, total_size = _overlap_and_sizes()
    return overlap * 200 >= total_size * min_percent


def _match_result(min_percent: int) -> Column:
    """Return the score and location of the match between ``bigrams`` and ``template``, or null if below threshold."""
    overlap, total_size = _overlap_and_sizes()
    match = struct(
        (2 * overlap / total_size).alias("dice"), "template_size", "licence"
    ).alias("match")
    finding = struct(
        match,
        overlap.alias("overlap"),
        "template",
        "text_id",
        "first_line",
        "last_line",
    )
    return when(_meets_dice_threshold(min_percent), finding)


def _passage_explains_window(passage: Column, window: Column) -> Column:
    return (
        (passage["text_id"] == window["text_id"])
        & (passage["first_line"] <= window["last_line"])
        & (window["first_line"] <= passage["last_line"])
        & _are_similar(passage["template"], window["template"])
    )


def _are_similar(one: Column, other: Column) -> Column:
    """Check whether more than half of the smaller template's bigrams also occur in the other template."""
    return 2 * F.size(array_intersect(one, other)) > least(F.size(one), F.size(other))


def _word_hashes(text: Column) -> Column:
    return transform(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0),
        lambda word: xxhash64(word),
    )


def _bigram_hashes(words_col: str) -> Column:
    num_bigrams = greatest(F.size(words_col) - 1, lit(0))
    return zip_with(
        F.slice(words_col, 1, num_bigrams),
        F.slice(words_col, 2, num_bigrams),
        lambda one, other: xxhash64(one, other),
    )


def _distinct_bigrams(words_col: str) -> Column:
    return array_distinct(_bigram_hashes(words_col))


def _size_bucket(size: Column) -> Column:
    return floor(log(_SIZE_BUCKET_RATIO, size + 1))


def _line_position(paragraph_idx: Column | int, line_idx: Column | int) -> Column:
    """Encode paragraph and line indices as a single position that increases monotonically through the text."""
    return lit(paragraph_idx).cast("bigint") * (_END_SENTINEL + 1) + line_idx


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    """Split text into paragraphs, lines and word hashes. ``text_id`` distinguishes texts with the same ``doc_id``."""
    paragraphs = transform(
        split("text", r"\n\s*\n"),
        lambda paragraph: transform(split(paragraph, "\n"), _word_hashes),
    )
    return docs.select(
        "doc_id", xxhash64("text").alias("text_id"), paragraphs.alias("paragraphs")
    )


def _build_passages(tokenized_docs: DataFrame) -> DataFrame:
    """Explode documents into passages: one per line, multi-line paragraph and multi-paragraph text."""

    def make_passage(words: Column, first_line: Column, last_line: Column) -> Column:
        return struct(
            words.alias("words"),
            first_line.alias("first_line"),
            last_line.alias("last_line"),
        )

    def combine_parts(
        parts: Column, words: Column, first_line: Column, last_line: Column
    ) -> Column:
        return when(
            F.size(parts) > 1, array(make_passage(words, first_line, last_line))
        ).otherwise(array())

    def expand_paragraph(lines: Column, paragraph_idx: Column) -> Column:
        line_passages = transform(
            lines,
            lambda words, i: make_passage(
                words,
                _line_position(paragraph_idx, i),
                _line_position(paragraph_idx, i),
            ),
        )
        return concat(
            line_passages,
            combine_parts(
                lines,
                flatten(lines),
                _line_position(paragraph_idx, 0),
                _line_position(paragraph_idx, _END_SENTINEL),
            ),
        )

    full_text = combine_parts(
        col("paragraphs"),
        flatten(flatten("paragraphs")),
        _line_position(0, 0),
        _line_position(_END_SENTINEL, 0),
    )
    passages = inline_outer(
        concat(flatten(transform("paragraphs", expand_paragraph)), full_text)
    )
    return (
        tokenized_docs.select("doc_id", "text_id", passages)
        .withColumn("bigrams", _distinct_bigrams("words"))
        .drop("words")
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_percent: int
) -> DataFrame:
    """Build a DataFrame of each template's bigrams, size bounds and prefix-filter probes.

    In a match, the overlap, and therefore each side's size, is at least ``min_percent / (200 - min_percent)``
    times the bigram count of either side.
    """
    template_structs = array(
        *[struct(lit(licence), lit(text)) for licence, text in templates]
    )
    templates_df = spark.range(1, numPartitions=1).select(
        inline(template_structs.cast("array<struct<licence string, text string>>"))
    )
    size = F.size("template").cast("bigint")
    return (
        templates_df.select("licence", _word_hashes(col("text")).alias("words"))
        .select(
            "licence",
            _distinct_bigrams("words").alias("template"),
            (F.size("words") - 1).alias("width"),
        )
        .withColumns(
            {
                "template_size": size,
                "smallest": ceil(size * min_percent / (200 - min_percent)),
                "largest": floor(size * (200 - min_percent) / min_percent),
            }
        )
        .withColumn(
            "probes", F.slice("template", 1, (size - col("smallest") + 1).cast("int"))
        )
    )
