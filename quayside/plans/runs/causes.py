"""Cluster failed attempts by cause, even when their messages differ in wording, table names and numbers.

An attempt's message is the last line of its last error. Messages are normalized to templates, which leaves far
fewer rows than there are logs. A template that mostly appears before the final line is not treated as a cause.

Words are then weighted by inverse document frequency (IDF) across templates, and each word's leader is the most
frequent template containing it. A template is linked to the leader with the highest cosine similarity, provided it
meets the threshold, and the resulting trees are the groups. Each template is therefore compared with only one
leader per word, which avoids an all-pairs comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.log_text import last_error_entry
from quayside.functions.sql_text import literal, named
from quayside.operators.chains import resolve_terminal_nodes
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import Lookup
from quayside.plans.runs.logs import HAS_FAILED, TASK_KEY
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize

MIN_SIMILARITY = 0.5

NO_LOG = "(no log)"
NO_ERROR_LINE = "(no error line)"
NO_CAUSE = "(no cause given)"

# (pattern, replacement) pairs for the parts of a message that vary between occurrences of the same cause.
_MASKING_PATTERNS = (
    (r"^\[[^\]]*\]\s*([A-Z]+\s*-\s*)?", ""),
    (r"(?<!\w)'[^']*'|\"[^\"]*\"", "<value>"),
    (r"(?<!\S)[^\s/\\]*+[/\\]\S*", "<path>"),
    (r"\b[A-Z][A-Z0-9]*+(?:[_.][A-Z0-9]++)++\b", "<name>"),
    (r"(?<![\w.-])[\w.-]*[0-9]\w*", "#"),
)
_WORDS = r"array_distinct(regexp_extract_all(lower(regexp_replace(template, '<[a-z]+>', ' ')), r'\p{L}+', 0))"


def message_template_expr(message: str) -> str:
    """Return a SQL expression that strips the log prefix and masks values, paths, object names and numbers."""
    for pattern, mask in _MASKING_PATTERNS:
        message = f"regexp_replace({message}, {literal(pattern)}, {literal(mask)})"
    return f"trim({message})"


def group_templates(
    templates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add ``cause``, the root template of the group, to each distinct ``template`` and its ``attempts`` count."""
    vectors = Lookup(_build_word_vectors(templates), ["candidate"])
    candidates = vectors.rows.selectExpr(
        "candidate AS template", "weights AS own", "explode(leaders) AS candidate"
    )
    pairs = vectors.join(
        candidates.filter("template != candidate"), "inner", spread_by=["template"]
    )

    def sum_weights(weights: str) -> str:
        return f"aggregate(map_values({weights}), 0D, (sum, weight) -> sum + weight)"

    shared_weights = (
        "map_filter(own, (word, weight) -> map_contains_key(weights, word))"
    )
    cosine = f"{sum_weights(shared_weights)} / sqrt({sum_weights('own')} * {sum_weights('weights')})"
    matches = pairs.select("template", "candidate", *named(similarity=cosine)).filter(
        f"similarity >= {min_similarity}"
    )

    # Edges always point to a template with a greater (attempts, template), so they cannot form a cycle.
    edges = keep_latest(matches, ["template"], ["similarity", "candidate"])
    roots = resolve_terminal_nodes(
        edges.selectExpr("template AS node", "candidate AS successor")
    ).toDF("template", "head")
    with_roots = templates.join(roots, "template", "left")
    return with_roots.selectExpr(
        "template", "attempts", "coalesce(head, template) AS cause"
    )


def _build_word_vectors(templates: DataFrame) -> DataFrame:
    """Return each template as ``candidate``, with the squared IDF ``weights`` of its words and their ``leaders``."""
    template_words = templates.selectExpr(
        "template", "attempts", f"explode({_WORDS}) AS word"
    )
    vocabulary = template_words.groupBy("word").agg(
        *named(
            weight=f"pow(ln(1 + {templates.count()} / count(*)), 2)",
            leader="max_by(template, struct(attempts, template))",
        )
    )
    weighted = Lookup(vocabulary, ["word"]).join(
        template_words, "inner", spread_by=["template"]
    )
    return weighted.groupBy(*named(candidate="template")).agg(
        *named(
            weights="map_from_entries(sort_array(collect_list(struct(word, weight))))",
            leaders="collect_set(leader)",
        )
    )


def group_failures(
    attempts: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each failed attempt with its last error ``message`` and its group's ``group_id``, ``cause`` and size.

    The id is a hash of the cause, so it is stable across runs.
    """
    failures = materialize(_extract_error_messages(attempts.filter(HAS_FAILED)))
    final_lines = failures.selectExpr("template", "1 AS ends", "0 AS leads_in")
    template_stats = materialize(
        final_lines.union(failures.selectExpr("explode(lead_ins)", "0", "1"))
        .groupBy("template")
        .agg(*named(attempts="sum(ends)", is_lead_in="sum(leads_in) > sum(ends)"))
    )
    has_cause = f"NOT is_lead_in AND template NOT IN ('{NO_LOG}', '{NO_ERROR_LINE}')"
    without_cause = template_stats.filter(f"NOT ({has_cause})").selectExpr(
        "template", "attempts", f"IF(is_lead_in, '{NO_CAUSE}', template) AS cause"
    )
    grouped = group_templates(template_stats.filter(has_cause), min_similarity).union(
        without_cause
    )

    group_sizes = Lookup(
        grouped.groupBy("cause").agg(*named(group_attempts="sum(attempts)")), ["cause"]
    )
    groups = Lookup(
        group_sizes.join(grouped.drop("attempts"), "inner", spread_by=["template"]),
        ["template"],
    )
    return groups.join(failures, "inner", spread_by=["attempt_id"]).select(
        "attempt_id",
        *TASK_KEY,
        "message",
        *named(group_id="xxhash64(cause)"),
        "cause",
        "group_attempts",
    )


def _extract_error_messages(attempts: DataFrame) -> DataFrame:
    """Return each attempt's ``message``, its ``template``, and the templates of the preceding lines (``lead_ins``)."""
    template = f"""CASE
        WHEN entry IS NOT NULL THEN {message_template_expr("element_at(entry, -1)")}
        WHEN has_log THEN '{NO_ERROR_LINE}'
        ELSE '{NO_LOG}'
    END"""
    preceding = f"array_distinct(transform(slice(entry, 1, array_size(entry) - 1), line -> {message_template_expr('line')}))"
    entries = attempts.select(
        "*", *named(entry=last_error_entry("content"), has_log="content != ''")
    )
    message_columns = named(
        message="element_at(entry, -1)", template=template, lead_ins=preceding
    )
    return entries.select("attempt_id", *TASK_KEY, *message_columns)


def failure_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed attempts by cause and assign each attempt to its group."""
    return group_failures(read_input(spark, data_dir, "task_logs"))
