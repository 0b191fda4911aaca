"""License detection with ordered rules, using only built-in Spark functions.

Each text is tokenized into words. A keyword prefilter selects the few candidate rules, and only their
regular expressions run. Each match is a span of words. A match is suppressed if it overlaps one of
higher priority or is contained in one of equal priority; for identical spans, the earlier rule takes
precedence. This prevents "GNU Lesser General Public License" from also resolving to the GPL.

Texts are read once and only the matches are shuffled.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    from_json,
    inline,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from skyledger.llm.license_rules import CONFIDENCE, RULES, Rule
from skyledger.llm.tasks import sanitise_text
from skyledger.runtime import spread

_SEPARATORS = "".join(
    chr(code_point) for code_point in range(0x80) if not chr(code_point).isalnum()
)
_DOCUMENT_KEY = ("doc_id", "text_hash")


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per match with `doc_id`, `label`, `priority`, `first_word`, `end_word` and `suppressed`.

    Word positions are zero-based and `end_word` is exclusive. Duplicate input rows are reported once.
    """
    matches = _resolve_matches(docs, rules).filter("first_word IS NOT NULL")
    return matches.select(
        "doc_id", "label", "priority", "first_word", "end_word", "suppressed"
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return a license summary for each row of `docs`, including duplicates and rows with a null id.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased.

    - `n_words` is the word count.
    - `n_base` counts all base rule matches, including suppressed ones. `first_word` and `last_word` are
      their minimum and maximum start positions (null if none), and `base_labels` lists their labels.
    - `labels` also includes the labels of other unsuppressed matches, while `resolved_labels` covers
      only unsuppressed matches. Lists are deduplicated, sorted and comma-separated.
    - `score` is the highest match confidence, or 0 if there are no matches.

    Null text is treated as empty: no words, no matches and empty lists. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """

    def collect_labels(condition: Column) -> Column:
        return array_join(array_sort(collect_set(when(condition, col("label")))), ",")

    is_match = col("first_word").isNotNull()
    is_base = is_match & col("base")
    is_unsuppressed = is_match & ~col("suppressed")
    return (
        _resolve_matches(docs, rules)
        .groupBy(*_DOCUMENT_KEY, "n_words")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("first_word"))).alias("first_word"),
            F.max(when(is_base, col("first_word"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_base | is_unsuppressed).alias("labels"),
            F.max(when(is_unsuppressed, col("confidence")).otherwise(0.0)).alias(
                "score"
            ),
            collect_labels(is_unsuppressed).alias("resolved_labels"),
            F.min("copies").alias("copies"),
        )
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("text_hash", "copies")
    )


def _resolve_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `suppressed` flag to the output of `_find_matches`."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = doc_window.orderBy("first_word", desc("end_word"), "rule")
    following_window = doc_window.orderBy(desc("first_word"), "end_word", desc("rule"))
    priority = col("priority")
    start = col("first_word")
    end = col("end_word")

    # A running max/min in each direction detects containment and overlap without a self-join.
    suppressed = lit(False)
    for level in sorted({rule.priority for rule in rules}):
        is_contained = F.max(when(priority == level, end)).over(preceding_window) >= end
        overlaps_preceding = (
            F.max(when(priority > level, end)).over(preceding_window) > start
        )
        overlaps_following = (
            F.min(when(priority > level, start)).over(following_window) < end
        )
        suppressed |= (priority == level) & (
            is_contained | overlaps_preceding | overlaps_following
        )
    return _find_matches(docs, rules).withColumn(
        "suppressed", coalesce(suppressed, lit(False))
    )


def _find_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the matches for each distinct input row, with its occurrence count in `copies`.

    Rows with a null `first_word` are not matches; they ensure every document appears in the output.
    """
    normalised_text = translate(
        sanitise_text(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    candidates = (
        spread(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            xxhash64(sanitise_text()).alias("text_hash"),
            array_remove(split(normalised_text, " "), "").alias("words"),
        )
        .select(
            *_DOCUMENT_KEY,
            size("words").cast("long").alias("n_words"),
            array_intersect("words", keywords).alias("keywords"),
            # Prefix each word with a space so the number of spaces before a match is its word offset.
            concat(lit(" "), array_join("words", " ")).alias("line"),
        )
        .withColumn("keyword", explode_outer("keywords"))
        .join(broadcast(_build_rule_table(docs.sparkSession, rules)), "keyword", "left")
    )
    # Wrap each match in delimiters and split on them, so the odd-indexed segments are the matches.
    segments = split(regexp_replace("line", col("pattern"), lit(",$0,")), ",")
    word_counts = transform(segments, lambda segment: regexp_count(segment, lit(" ")))
    segmented = candidates.select(
        *_DOCUMENT_KEY,
        "n_words",
        "rule",
        "label",
        "priority",
        "confidence",
        "base",
        word_counts.alias("sizes"),
    )
    end = F.sum("size").over(
        Window.partitionBy(*_DOCUMENT_KEY, "rule").orderBy("stretch")
    )
    return (
        segmented.groupBy(segmented.columns)
        .agg(count("*").alias("copies"))
        .repartition(*_DOCUMENT_KEY)
        .select("*", posexplode_outer("sizes").alias("stretch", "size"))
        .drop("sizes")
        .withColumn("end_word", when(col("stretch") % 2 == 1, end))
        .withColumn("first_word", col("end_word") - col("size"))
    )


def _build_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build the rule table from a single JSON literal, anchoring each `pattern` to word boundaries."""
    rows = [
        rule._asdict()
        | {
            "rule": index,
            "pattern": f" (?:{rule.pattern})(?![^ ])",
            "confidence": CONFIDENCE[rule.priority],
        }
        for index, rule in enumerate(rules)
    ]
    schema = (
        "array<struct<rule int, keyword string, pattern string, label string, priority int, "
        "confidence double, base boolean>>"
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )
