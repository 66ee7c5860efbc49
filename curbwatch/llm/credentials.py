"""Detect and redact credentials using only built-in DataFrame functions.

Strong patterns identify a credential on their own. Others, such as a username, host or opaque string, are *weak*
because they are common in ordinary text. A usable credential has several parts that appear close together, so a weak
match is reported only if an interval join finds a complementary match nearby in the same paragraph.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.tables import (
    DOC_KEY,
    doc_key,
    repartition_if_small,
    materialize,
    sanitized_text,
)


class Rule(NamedTuple):
    """A detection rule. The prefilter evaluates `pattern` only on texts containing one of the substrings in `needs`."""

    kind: str
    role: str
    is_weak: bool
    pattern: str
    needs: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = (
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}({_VALUE}+)"
)
_MIN_ASSIGNED_SECRET_LENGTH = 6
_BASE64 = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_CHARS = (":", "=")

# Rule order breaks ties between spans with the same start offset.
RULES = (
    Rule("assign", "secret", False, _ASSIGNMENT, _ASSIGNMENT_CHARS),
    Rule("access", "identifier", False, "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    Rule("hex", "secret", False, "[0-9a-f]{24,}"),
    Rule(
        "key",
        "secret",
        True,
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin|key|auth){_ASSIGNMENT_OPERATOR}{_VALUE}{{4,}}",
        _ASSIGNMENT_CHARS,
    ),
    Rule("userinfo", "secret", True, r"(?<=://)[\w.%-]++:[^\s/@]++(?=@)", ("://",)),
    Rule(
        "opaque",
        "secret",
        True,
        rf"(?<!{_BASE64})(?={_BASE64}{{20}})(?={_BASE64}*\d)(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z]){_BASE64}+=*",
        tuple("0123456789"),
    ),
    Rule(
        "account",
        "identifier",
        True,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:user|client|account|app|key)_?id){_ASSIGNMENT_OPERATOR}[\w.@-]{{3,}}",
        _ASSIGNMENT_CHARS,
    ),
    Rule(
        "host",
        "endpoint",
        True,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server){_ASSIGNMENT_OPERATOR}[\w.-]{{3,}}(?::\d+)?",
        _ASSIGNMENT_CHARS,
    ),
    Rule(
        "url",
        "endpoint",
        True,
        r"(?<!\w)[a-z][a-z0-9+]{1,15}://(?:[^\s/@]++@)?[\w.-]+(?::\d+)?",
        ("://",),
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if not rule.is_weak)

_SCOPE_END = Rule("paragraph", "scope", True, r"\n[\x20\t\r]*+\n")
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, is_linked: boolean>>"
_PAGE_CHARS = 1024


def scan_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return `doc_id` and the detected `spans` (`kind`, `start`, `end`, `is_linked`) for each input row.

    A span is the full match of one of the `RULES`, in code points with an exclusive end. Matches of the same kind are
    leftmost and non-overlapping. A span is *linked* if a complementary match (a secret for an identifier or endpoint,
    and vice versa) overlaps it or is within `reach` characters, with no blank line between them. Weak matches are
    reported only when linked. Spans are sorted by start offset, then by rule order.

    Null or empty text has no spans. Duplicate rows and null ids are preserved, and other columns are ignored. Empty
    input returns an empty DataFrame. Runtime is linear in text length and number of matches.
    """
    candidates = repartition_if_small(docs.select("doc_id", "text")).filter(
        _may_have_findings()
    )
    joined = docs.select("doc_id", *doc_key()).join(
        _spans_by_document(candidates, reach), DOC_KEY, "left"
    )
    return joined.select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def redact_credentials(
    docs: DataFrame,
    reach: int = 200,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans of `text` reported by `scan_credentials` with `placeholder`, keeping all rows and columns.

    If `length_column` is set, it is updated to the length of the redacted text. Rows without findings, including those
    with null text, are unchanged, and nearly all of them avoid a shuffle.
    """
    candidates = materialize(docs.filter(_may_have_findings()), "credential-suspects")
    keyed = candidates.select(F.struct("*").alias("row"), *doc_key())
    joined = keyed.join(_spans_by_document(candidates, reach), DOC_KEY, "left")
    redacted_text = F.when(
        F.isnotnull("spans"),
        _redact_spans(F.make_valid_utf8("row.text"), F.col("spans"), placeholder),
    )
    updated = F.col("row").withField("text", F.col("redacted"))
    if length_column:
        updated = updated.withField(
            length_column,
            F.length("redacted").cast(docs.schema[length_column].dataType),
        )
    row = F.when(F.isnull("redacted"), F.col("row")).otherwise(updated)
    redacted_docs = joined.select("row", redacted_text.alias("redacted")).select(
        F.inline(F.array(row))
    )
    return docs.filter(~_may_have_findings()).union(redacted_docs)


def _may_have_findings() -> Column:
    """Build a non-null prefilter predicate for texts that match a strong rule or complementary weak rules."""
    text = F.coalesce("text", F.lit(""))

    def matches_any(rules: list[Rule]) -> Column:
        return reduce(
            or_,
            (
                reduce(or_, map(text.contains, rule.needs)) & text.rlike(rule.pattern)
                for rule in rules
            ),
        )

    secret_rules = [rule for rule in RULES if rule.is_weak and rule.role == "secret"]
    context_rules = [rule for rule in RULES if rule.is_weak and rule.role != "secret"]
    return matches_any([rule for rule in RULES if not rule.is_weak]) | matches_any(
        context_rules
    ) & matches_any(secret_rules)


def _spans_by_document(docs: DataFrame, reach: int) -> DataFrame:
    """Return the sorted spans for each document with at least one finding."""
    if reach < 1:
        raise ValueError("The reach must be positive")
    findings = _with_links(
        materialize(_find_matches(docs), "credential-parts"), reach
    ).filter("is_linked OR NOT is_weak")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", "kind", "end", "is_linked"))
    )
    fields = ("kind", "start", "end", "is_linked")
    spans = F.transform(
        sorted_findings,
        lambda finding: F.struct(*(finding[name].alias(name) for name in fields)),
    )
    return findings.groupBy(*DOC_KEY).agg(spans.alias("spans"))


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match, with its offsets and paragraph index."""
    rules = (*RULES, _SCOPE_END)
    matches = F.array(
        *(F.regexp_extract_all("text", F.lit(rule.pattern), 0) for rule in rules)
    )
    by_rule = docs.select(*doc_key(), sanitized_text()).select(
        "*", F.posexplode(matches).alias("rule", "matches")
    )

    def rule_field(field: str) -> Column:
        return F.array(*(F.lit(getattr(rule, field)) for rule in rules))[
            F.col("rule")
        ].alias(field)

    def measure_match(match: Column, gap: Column) -> Column:
        is_short = (
            F.length(F.regexp_extract(match, _ASSIGNMENT, 2))
            < _MIN_ASSIGNED_SECRET_LENGTH
        )
        is_dropped = (rule_field("kind") == "assign") & is_short
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            is_dropped.alias("is_dropped"),
        )

    # Spark has no function that returns all match offsets, so derive them from a running sum of match and gap lengths.
    lengths = F.zip_with(
        "matches", F.split("text", rule_field("pattern")), measure_match
    )
    lengths = by_rule.filter("size(matches) > 0").select(
        *DOC_KEY, "rule", F.posexplode(lengths).alias("number", "step")
    )
    lengths = (
        lengths.select(*DOC_KEY, "rule", "number", "step.*")
        .filter("length IS NOT NULL")
        .distinct()
    )
    end = F.sum(F.expr("gap + length")).over(
        Window.partitionBy(*DOC_KEY, "rule").orderBy("number")
    )
    spans = (
        lengths.repartition(*DOC_KEY)
        .withColumn("end", end)
        .filter("NOT is_dropped")
        .select(
            *DOC_KEY,
            "rule",
            *map(rule_field, ("kind", "role", "is_weak")),
            F.expr("end - length AS start"),
            "end",
        )
    )
    paragraph_idx = F.count_if(F.col("role") == _SCOPE_END.role).over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    return spans.withColumn("scope", paragraph_idx).filter(
        F.col("role") != _SCOPE_END.role
    )


def _with_links(matches: DataFrame, reach: int) -> DataFrame:
    """Add `is_linked`. The interval join runs as an equi-join on offset bins, each containing only a few matches."""

    def explode_bins(margin: int) -> Column:
        return F.expr(
            f"explode(sequence(greatest(start - {margin}, 0) div {reach}, (end + {margin}) div {reach}))"
        )

    join_keys = [*DOC_KEY, "scope", "cell", "is_secret"]
    targets = matches.select(
        "*", explode_bins(0).alias("cell"), F.expr("role = 'secret' AS is_secret")
    ).alias("offer")
    probes = matches.select(
        "*", explode_bins(reach).alias("cell"), F.expr("role != 'secret' AS is_secret")
    ).alias("wish")
    keys_equal = [F.col(f"offer.{name}") == F.col(f"wish.{name}") for name in join_keys]
    is_near = F.expr(
        f"offer.start <= wish.end + {reach} AND wish.start <= offer.end + {reach}"
    )
    match_key = [*DOC_KEY, "rule", "start"]
    linked = probes.join(targets, [*keys_equal, is_near], "left_semi").select(
        *match_key, F.lit(True).alias("is_linked")
    )
    return matches.join(linked.distinct(), match_key, "left").fillna(False, "is_linked")


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single placeholder.

    With starts and ends sorted separately, the unredacted segments lie exactly between an end and the next start. They
    are sliced from fixed-size pages, because indexing into a UTF-8 string takes time linear in the offset.
    """

    def extract_unredacted_segments(inputs: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            length = inputs.stops[index] - start
            page = F.floor(start / _PAGE_CHARS)
            pages = F.slice(
                inputs.pages,
                (page + 1).cast("int"),
                (length / _PAGE_CHARS + 2).cast("int"),
            )
            is_first_or_last = (index == 0) | (index == F.size(inputs.stops) - 1)
            segment = F.substr(
                F.array_join(pages, ""),
                (start % _PAGE_CHARS + 1).cast("int"),
                length.cast("int"),
            )
            return F.when(is_first_or_last | (length > 0), segment)

        return F.transform(inputs.starts, extract_segment)

    inputs = F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0).alias(
            "pages"
        ),
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")).alias(
            "starts"
        ),
        F.array_append(spans["start"], F.length(text).cast("long")).alias("stops"),
    )
    # Bind `inputs` to a lambda variable so Spark evaluates it once rather than once per segment.
    return F.array_join(
        F.transform(F.array(inputs), extract_unredacted_segments)[0], placeholder
    )
