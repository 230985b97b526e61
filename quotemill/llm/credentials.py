"""Detect leaked credentials, including those made up of several harmless-looking parts.

A credential has up to three parts: an identifier, a secret and the endpoint that accepts them.
Strong parts, such as a long value assigned to ``password``, are always reported. Weak parts, such
as a username, a URL or a random-looking token, are inconclusive alone. They are reported only if an
interval join finds a complementary part nearby in the same paragraph.

Only built-in Spark expressions are used, and the interval join carries match offsets, never text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.expressions import let, null_to_empty
from quotemill.operators.joins import broadcast_if_small
from quotemill.session import checkpoint_dataframe

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

MAX_PAIR_DISTANCE_CHARS = 200
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPartRule:
    """A regex rule for one credential part; ``value_group`` is the group that ends each match.

    A match is reported on its own if its value has at least ``strong_length`` characters. A shorter
    value of at least ``weak_length`` must pair with another part to be reported, as
    ``linked_<kind>``.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    strong_length: int | None = None
    weak_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHAR = "[A-Za-z0-9+/_-]"

_ASSIGNED_SECRET = (
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
)
_ASSIGNED_ACCOUNT = (
    rf"(?i)(user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT}([\w.@-]+)"
)
_URL_LOGIN = r"://([\w.%+-]+:[\w.%+~!$&*=-]+)(?=@)"
_MIXED_KEY = (
    f"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{24}})"
    f"(?={_KEY_CHAR}*[0-9])(?={_KEY_CHAR}*[A-Z])(?={_KEY_CHAR}*[a-z]){_KEY_CHAR}+=*"
)
_URL = r"(?<![a-z])[a-z]{2,12}://[\w.:@%/~+-]*[\w/]"
_ASSIGNED_HOST = (
    rf"(?i)(host(?:name)?|server|endpoint){_ASSIGNMENT}([\w-]+\.[\w.:-]*\w)"
)

# Findings with the same start offset are listed in this order.
PART_RULES = (
    CredentialPartRule(
        "assign", SECRET, _ASSIGNED_SECRET, 2, strong_length=12, weak_length=4
    ),
    CredentialPartRule(
        "access", IDENTIFIER, "AKIA[A-Z0-9]+", strong_length=18, weak_length=12
    ),
    CredentialPartRule("hex", SECRET, "[0-9a-f]{16,}", strong_length=16),
    CredentialPartRule("url_login", SECRET, _URL_LOGIN, 1, strong_length=3),
    CredentialPartRule("key", SECRET, _MIXED_KEY),
    CredentialPartRule("account", IDENTIFIER, _ASSIGNED_ACCOUNT, 2, weak_length=3),
    CredentialPartRule("url", ENDPOINT, _URL),
    CredentialPartRule("host", ENDPOINT, _ASSIGNED_HOST, 2),
)

_PARAGRAPH_BREAK = CredentialPartRule("break", "break", r"\n[\x20\t\r]*\n")


def scan_credentials(
    docs: DataFrame,
    rules: Sequence[CredentialPartRule] = PART_RULES,
    reach: int = MAX_PAIR_DISTANCE_CHARS,
) -> DataFrame:
    """Add ``findings`` and ``redacted_text`` to every row of ``docs``.

    A finding has a ``kind``, a ``role``, and zero-based ``[start, end)`` code point offsets.
    Findings are sorted by start, then in the order of ``rules``. Each rule's matches are leftmost
    and non-overlapping. A secret pairs with a part of another role if they are at most ``reach``
    characters apart with no blank line between them. Redaction replaces only the findings' values,
    so a prefix like ``password=`` is preserved.

    Null or empty text has no findings and is returned unchanged. Rows are keyed by both ``doc_id``
    and text, so null ids, duplicate ids and duplicate rows each get the result for their own text.
    Text is never truncated. Input columns with the same name as an output column are replaced.
    """
    join_key = struct(col("doc_id"), xxhash64("text").alias("text_hash"))
    texts = docs.select(join_key.alias("doc"), null_to_empty("text").alias("text"))
    parts = checkpoint_dataframe(_extract_credential_parts(texts, rules))
    reported_parts = parts.filter("is_strong").unionByName(
        _find_paired_weak_parts(parts, reach)
    )
    doc_findings = broadcast_if_small(_group_findings_by_document(reported_parts))

    # Precompute the join key as a column so no text is shuffled if the caller only needs findings.
    keyed_docs = docs.drop("findings", "redacted_text").withColumn("findings", join_key)
    redacted = when(
        doc_findings.cuts.isNotNull(), _redact_text(keyed_docs.text, doc_findings.cuts)
    )
    return keyed_docs.join(
        doc_findings, keyed_docs.findings == doc_findings.doc, "left"
    ).select(
        *(keyed_docs[f"`{name}`"] for name in keyed_docs.columns[:-1]),
        coalesce(doc_findings.findings, array()).alias("findings"),
        coalesce(redacted, keyed_docs.text).alias("redacted_text"),
    )


def _extract_credential_parts(
    texts: DataFrame, rules: Sequence[CredentialPartRule]
) -> DataFrame:
    """Return one row per strong or weak part, with its offsets and paragraph index."""
    text = col("text")
    candidates = concat(
        *(
            _find_rule_matches(text, rule, rule_index)
            for rule_index, rule in enumerate(rules)
        )
    )
    breaks = _find_rule_matches(text, _PARAGRAPH_BREAK, len(rules))
    all_matches = let(
        candidates, lambda matches: when(size(matches) > 0, concat(matches, breaks))
    )

    # Spark does not return match offsets, so derive them from a running sum of lengths.
    rule_window = Window.partitionBy("doc", "rule").orderBy("ordinal")
    doc_window = Window.partitionBy("doc").orderBy("start")
    is_break = col("role") == _PARAGRAPH_BREAK.role
    return (
        texts.select("doc", inline(all_matches))
        .distinct()
        .withColumn("end", F.sum("step_chars").over(rule_window))
        .withColumn("end_byte", F.sum("step_bytes").over(rule_window))
        .withColumn("start", col("end") - col("chars"))
        .filter("is_candidate")
        .withColumn("scope", count_if(is_break).over(doc_window))
        .filter(~is_break)
        .drop("ordinal", "step_chars", "step_bytes", "chars", "is_candidate")
    )


def _find_rule_matches(
    text: Column, rule: CredentialPartRule, rule_index: int
) -> Column:
    """Return a rule's matches in order, each with its end offset relative to the previous end."""

    def build_match_struct(match: Column, gap: Column, ordinal: Column) -> Column:
        segment = concat(gap, match.whole)
        is_strong = length(match.value) >= lit(rule.strong_length)
        return struct(
            lit(rule_index).alias("rule"),
            ordinal.alias("ordinal"),
            when(is_strong, rule.kind).otherwise(f"linked_{rule.kind}").alias("kind"),
            lit(rule.role).alias("role"),
            coalesce(is_strong, lit(False)).alias("is_strong"),
            (length(match.value) >= rule.weak_length).alias("is_candidate"),
            length(segment).alias("step_chars"),
            octet_length(segment).alias("step_bytes"),
            length(match.whole).alias("chars"),
            octet_length(match.value).alias("value_bytes"),
        )

    def build_match_array(full_matches: Column) -> Column:
        values = regexp_extract_all(text, lit(rule.pattern), rule.value_group)
        matches = arrays_zip(full_matches.alias("whole"), values.alias("value"))
        match_structs = let(
            split(text, rule.pattern),
            lambda gaps: transform(
                matches, lambda match, i: build_match_struct(match, gaps[i], i)
            ),
        )
        return when(size(full_matches) > 0, match_structs).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_match_array)


def _find_paired_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return weak parts that have a complementary part within ``reach`` in the same paragraph.

    The interval join runs as an equi-join on offset bins, each of which holds only a few parts.
    """
    start, end = col("start"), col("end")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(sequence(floor(lower / (reach + 1)), floor(upper / (reach + 1))))

    weak_parts = parts.filter(~col("is_strong"))
    weak_parts = weak_parts.withColumn(
        "stretch", explode_bins(start - reach, end + reach)
    ).alias("weak")
    partners = parts.withColumn("stretch", explode_bins(start, end)).alias("partner")
    distance = greatest("weak.start", "partner.start") - least(
        "weak.end", "partner.end"
    )
    join_conditions = [
        *(
            col(f"weak.{key}") == col(f"partner.{key}")
            for key in ("doc", "scope", "stretch")
        ),
        (col("weak.role") == SECRET) != (col("partner.role") == SECRET),
        distance.between(0, reach),
    ]
    return (
        weak_parts.join(partners, join_conditions, "left_semi")
        .drop("stretch")
        .distinct()
    )


def _group_findings_by_document(reported_parts: DataFrame) -> DataFrame:
    """Collect each document's findings and the byte ranges to retain before redacted values."""
    value_start = col("end_byte") - col("value_bytes")
    doc_window = Window.partitionBy("doc").orderBy(value_start, "rule")
    prev_max_end = F.max("end_byte").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    retained_range = struct(col("covered").alias("start"), value_start.alias("end"))
    sorted_parts = sort_array(
        collect_list(struct("start", "rule", "end", "kind", "role"))
    )

    def to_finding(part: Column) -> Column:
        return struct(
            *(part[name].alias(name) for name in ("kind", "role", "start", "end"))
        )

    retained_ranges = sort_array(
        collect_list(when(value_start >= col("covered"), retained_range))
    )
    return (
        reported_parts.withColumn("covered", coalesce(prev_max_end, lit(0)))
        .groupBy("doc")
        .agg(
            transform(sorted_parts, to_finding).alias("findings"),
            struct(
                retained_ranges.alias("before"), F.max("end_byte").alias("rest")
            ).alias("cuts"),
        )
    )


def _redact_text(text: Column, cuts: Column) -> Column:
    """Redact by byte offset, since code point offsets would need a text scan for every finding."""

    def redact_bytes(text_bytes: Column) -> Column:
        leading_segments = transform(
            cuts.before,
            lambda span: substr(text_bytes, span.start + 1, span.end - span.start),
        )
        segments = array_append(leading_segments, substr(text_bytes, cuts.rest + 1))
        return array_join(segments.cast("array<string>"), REDACTED)

    return let(text.cast("binary"), redact_bytes)
