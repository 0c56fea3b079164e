"""Detect credentials in text: a broad regex finds candidates and a random forest filters out false positives.

Candidate matching, feature extraction and scoring are all per-row Spark SQL expressions, so scanning and
redacting a document need no Python UDFs or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import unique_column_name, sanitize_text
from quayside.llm.trees import TreeEnsemble
from quayside.sources.scratch import materialize, scratch_scope

MIN_SCORE = 0.5
MAX_TRAINING_FINDINGS = 100_000
PLACEHOLDER = "<SECRET>"

CONTEXT_CHARS = 48

# Matches private key blocks, URL passwords, quoted or unquoted assignment values, and any long token.
CANDIDATE_PATTERN = r"""(?x) (?<![\w+/]) (?:
    -----BEGIN[A-Z\x20]{1,24}PRIVATE\x20KEY----- [A-Za-z0-9+/=\s\\]++ -----END[A-Z\x20]{1,24}PRIVATE\x20KEY-----
  | (?<=:) [^\s:/@"'<>]{4,}+ (?=@)
  | (?<=[:=>]\x20?["']) [^\s"'<>]{8,}+ (?=["'])
  | (?<=[:=]\x20?) (?!//) [^\s"'`,;&<>(){}\[\]=]{8,}+ (?:={1,2}(?![\w"']))?
  | [\w+/-]{16,}+ (?:\.[\w+/-]{10,}+){0,4} (?:={1,2}(?![\w"']))?
)"""

# Words that are common in identifiers and placeholders but rare in real secrets.
DICTIONARY = """
    access account action admin api app application auth base buffer build cache change class client code config
    connection content context control count create data database default delete demo description dummy element
    enable environment error event example factory fake field file format function get group handler header here
    host image index information insert instance internal item key length list load local login manager max message
    method model name number object option package page password path placeholder private process product project
    property provider public read replace request resource response result sample secret server service session
    set setting source state static status storage string system table template test text time token type update
    user value version view window write your
""".split()

# Token prefixes of widely used services.
_VENDOR_PREFIX_PATTERN = r"^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|hf_|npm_|eyJ|-----BEGIN)"
_SECRET_KEYWORD_PATTERN = "(token|secret|passw|pwd|credential|bearer|auth(?!or\\b)|key)"
_BENIGN_KEYWORD_PATTERN = "(sha|md5|hash|checksum|digest|commit|etag|uuid|base64|integrity|public|id\\b|version|name|url|path)"
_PLACEHOLDER_PATTERN = r"example|your|xxxx|dummy|sample|change|placeholder|redacted|\*\*\*\*|0000000|^\$\{|^\{\{"


def fit_secret_filter(
    findings: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS, seed: int = 0
) -> TreeEnsemble:
    """Fit a random forest on labelled ``findings(value, before, after, path, is_secret)``.

    ``before`` and ``after`` hold the surrounding text. Training uses at most ``max_findings`` distinct findings,
    sampled by hash. Rows with a null value or label are dropped, and both classes must be present.
    """
    text_cols = [sanitize_text(name) for name in ("value", "before", "after", "path")]
    deduplicated = (
        findings.dropna(subset=["value", "is_secret"])
        .select(*text_cols, "is_secret")
        .distinct()
    )
    sample = deduplicated.orderBy(F.xxhash64(*deduplicated.columns)).limit(max_findings)
    with scratch_scope():
        train_df = materialize(
            sample.select(
                _extract_features(*text_cols).alias("row"),
                F.col("is_secret").cast("int").alias("label"),
            )
        )
        if train_df.select(F.count_distinct("label")).first()[0] != 2:
            raise ValueError("the findings must hold both secrets and false positives")
        forest = RandomForestClassifier(
            numTrees=31, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
        )
        return TreeEnsemble.of(
            forest.fit(train_df.withColumn("features", array_to_vector(F.col("row"))))
        )


def find_secrets(
    docs: DataFrame,
    forest: TreeEnsemble,
    path_column: str | None = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per candidate whose fraction of tree votes is at least ``min_score`` (0 keeps them all).

    Columns: ``doc_id``, ``start`` (zero-based character offset), ``length``, ``score`` and a SHA-256
    ``fingerprint``. The raw value is never returned. Null or empty text has no findings, a null path is treated
    as empty, and text is never truncated. Duplicate rows are reported once. Empty input returns no rows.
    """

    def summarize_segment(segment: Column) -> Column:
        return F.struct(
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["value"]).cast("long").alias("length"),
            segment["score"].alias("score"),
            F.sha2(segment["value"], 256).alias("fingerprint"),
        )

    def summarize_if_any_secret(segments: Column) -> Column:
        return F.when(
            F.exists(segments, lambda x: x["score"] >= min_score),
            F.transform(segments, summarize_segment),
        )

    text, path = sanitize_text(), _path(path_column)
    exploded = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text, path).alias("variant"),
        text.alias("text"),
        path.alias("path"),
    ).select(
        "doc_id",
        "variant",
        F.posexplode(
            _evaluate_once(
                _scan(F.col("text"), F.col("path"), forest), summarize_if_any_secret
            )
        ),
    )
    deduplicated = (
        exploded.select("doc_id", "variant", "pos", "col.*")
        .repartition("doc_id", "variant")
        .distinct()
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "variant").orderBy("pos")
    )
    spans = deduplicated.select(
        "doc_id",
        (end - F.col("length")).alias("start"),
        "length",
        "score",
        "fingerprint",
    )
    return spans.filter(F.col("score") >= min_score)


def redact_secrets(
    docs: DataFrame,
    forest: TreeEnsemble,
    path_column: str | None = "source",
    min_score: float = MIN_SCORE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret with ``placeholder`` and update ``n_chars`` if present. Null text stays null."""

    def redact_segment(segment: Column) -> Column:
        return F.concat(
            segment["gap"],
            F.when(segment["score"] >= min_score, placeholder).otherwise(
                segment["value"]
            ),
        )

    redacted = F.array_join(
        F.transform(_scan(sanitize_text(), _path(path_column), forest), redact_segment),
        "",
    )
    temp_col = unique_column_name(docs, "redacted")
    updates = {"text": F.col(temp_col)}
    if length_type := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = F.when(
            F.col(temp_col) != F.col("text"), F.length(temp_col).cast(length_type)
        ).otherwise(F.col("n_chars"))
    return (
        docs.withColumn(temp_col, F.when(F.col("text").isNotNull(), redacted))
        .withColumns(updates)
        .drop(temp_col)
    )


def _path(column: str | None) -> Column:
    return sanitize_text(column) if column else F.lit("")


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once even if ``func`` references it repeatedly."""
    return F.transform(F.array(expr), func)[0]


def _scan(text: Column, path: Column, forest: TreeEnsemble) -> Column:
    """Split text into ``(gap, value, score)`` segments: each candidate with its preceding text, then the unscored tail."""

    def score_segments(split_text: Column) -> Column:
        gaps = split_text["gaps"]
        values = split_text["values"]

        def score_segment(gap: Column, index: Column) -> Column:
            value = F.get(values, index)
            before = F.concat_ws("", F.get(values, index - 1), gap)
            votes = forest.total_column(
                _extract_features(value, before, F.get(gaps, index + 1), path)
            )
            score = F.when(value.isNotNull(), votes / len(forest.roots))
            return F.struct(
                gap.alias("gap"),
                F.coalesce(value, F.lit("")).alias("value"),
                score.alias("score"),
            )

        return F.transform(gaps, score_segment)

    def split_on_candidates(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array(text)
        )
        return F.struct(gaps.alias("gaps"), values.alias("values"))

    return _evaluate_once(
        _evaluate_once(
            F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), split_on_candidates
        ),
        score_segments,
    )


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Return a candidate's feature vector as an array of doubles."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def build_features(left_context: Column) -> Column:
        key_name = F.regexp_extract(left_context, r"([\w.-]+)\W*$", 1)
        char_features = [
            length,
            match_ratio("[0-9]"),
            match_ratio("[A-Z]"),
            match_ratio("[a-z]"),
            match_ratio("[^A-Za-z0-9]"),
            match_ratio("[AEIOUaeiou]"),
            F.size(F.array_distinct(F.split(value, ""))),
        ]
        transition_features = [
            F.regexp_count(value, F.lit("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"))
            / length,
            F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) / length,
            match_ratio("(?i)[b-df-hj-np-tv-xz]{5,}+"),
        ]
        format_features = [
            match_ratio(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
            value.rlike(f"(?i){_PLACEHOLDER_PATTERN}"),
            value.rlike(_VENDOR_PREFIX_PATTERN),
            value.rlike("^[0-9a-fA-F-]++$"),
        ]
        context_features = [
            key_name.rlike(_SECRET_KEYWORD_PATTERN),
            key_name.rlike(_BENIGN_KEYWORD_PATTERN),
            left_context.rlike(_SECRET_KEYWORD_PATTERN),
            left_context.rlike(r"""([:=>] ?|bearer )["']?$"""),
            left_context.rlike(r"://[^\s/]*:$") & after.startswith("@"),
            F.lower(F.left(after, F.lit(CONTEXT_CHARS))).rlike(_SECRET_KEYWORD_PATTERN),
        ]
        path_features = [
            path.rlike("(?i)test|example|sample|docs?/|readme|lock"),
            path.rlike("(?i)env|conf|secret|setting"),
        ]
        return F.array(
            *(
                feature.cast("double")
                for feature in char_features
                + transition_features
                + format_features
                + context_features
                + path_features
            )
        )

    return _evaluate_once(
        F.lower(F.right(before, F.lit(CONTEXT_CHARS))), build_features
    )
