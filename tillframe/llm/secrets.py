"""Detect and redact credentials, including those identifiable only from a combination of parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported on their own. Weak patterns, such as a user name, a URL or a random-looking string, are
common in ordinary text, so they are reported only when a complementary part occurs nearby in the
same paragraph. Proximity is checked with an interval self-join on the matches.

This module uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.columns import all_of, any_of
from tillframe.llm.corpus import select_keyed_texts, join_on_doc_key
from tillframe.llm.spans import bind, replace_spans
from tillframe.workspace import checkpoint

MAX_GAP = 200
REDACTION = "[SECRET]"

_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_VALUE = r"""[^\s"',;<>]+"""
# A blank line, or a section header in a configuration file.
_SCOPE_BREAK = r"\n(?:[ \t\r]*\n|\[[\w .-]+\](?=\r?\n))"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one credential part. With ``partners``, it is weak and requires one nearby.

    Every match contains one of the ``telltales`` substrings, which serve as a cheap prefilter.
    """

    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull
    partners: tuple[str, ...] = ()
    telltales: tuple[str, ...] = (":", "=")

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in the text."""
        return any_of(map(text.contains, self.telltales)) & text.rlike(self.pattern)


def _build_assignment_regex(key_pattern: str, value_pattern: str) -> str:
    return rf"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_OPERATOR}{value_pattern}"


def _has_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNMENT, 2)) >= 8


def _has_mixed_case_and_digit(match: Column) -> Column:
    return all_of(match.rlike(char_class) for char_class in ("[a-z]", "[A-Z]", "[0-9]"))


# Patterns by kind. Their order breaks ties between spans with the same start.
CREDENTIAL_PATTERNS = {
    "assign": CredentialPattern(_ASSIGNMENT, _has_long_value),
    "access": CredentialPattern("AKIA[A-Z0-9]{12,}", telltales=("AKIA",)),
    "hex": CredentialPattern("[0-9a-f]{32,}", telltales=("",)),
    "userinfo": CredentialPattern(
        r"://[^\s:/@]++:[^\s/@]++@[A-Za-z0-9.:-]+", telltales=("://",)
    ),
    "login": CredentialPattern(
        _build_assignment_regex(
            "user(?:_?name|_?id)?|uid|login|(?:client|account)_?s?id",
            "[A-Za-z0-9@_.-]+",
        ),
        partners=("assign", "hex", "passphrase", "opaque"),
    ),
    "passphrase": CredentialPattern(
        _build_assignment_regex("pass(?:word|wd|phrase)?|pwd|secret", _VALUE),
        partners=("access", "login", "host", "url"),
    ),
    "opaque": CredentialPattern(
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        _has_mixed_case_and_digit,
        partners=("access", "login"),
        telltales=("",),
    ),
    "host": CredentialPattern(
        _build_assignment_regex("host(?:name)?|server|endpoint", _VALUE),
        partners=("assign", "access", "passphrase"),
    ),
    "url": CredentialPattern(
        rf"://{_VALUE}", partners=("assign", "access", "passphrase")
    ),
}


def scan_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Add ``spans`` and ``redacted_text`` to each document.

    Each span has ``start``, ``end``, ``kind`` and ``linked``, the kinds of the complementary parts
    within ``max_gap`` characters. Spans are sorted by start, then by ``CREDENTIAL_PATTERNS`` order.
    A span covers the full match, so an assignment includes its key. Matches of the same kind never
    overlap. Overlapping matches of different kinds are merged into a single redaction.

    A null text has no spans and stays null. Ids do not affect matching, and duplicate rows each get
    the same result.
    """
    if max_gap < 1:
        raise ValueError("max_gap must be at least 1")
    findings = _link_nearby_matches(
        checkpoint(_parts(select_keyed_texts(docs))), max_gap
    )
    rank = F.array_position(F.lit(list(CREDENTIAL_PATTERNS)), F.col("kind")).alias(
        "rank"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", rank, "end", "kind", "linked"))
    )
    doc_spans = findings.groupBy("doc_key").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    )
    with_spans = join_on_doc_key(docs, doc_spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    redactions = F.transform(
        "spans", lambda span: span.withField("replacement", F.lit(REDACTION))
    )
    return with_spans.withColumn(
        "redacted_text", replace_spans(F.col("text"), redactions)
    )


def _parts(texts: DataFrame) -> DataFrame:
    """Return one row per accepted match: ``doc_key``, ``scope``, ``kind``, ``start``, ``end``."""
    text = F.col("text")
    patterns = {**CREDENTIAL_PATTERNS, "break": CredentialPattern(_SCOPE_BREAK)}
    # Every finding involves a strong match, a login or a passphrase, so skip texts with none.
    prefilter_kinds = [
        kind for kind, spec in CREDENTIAL_PATTERNS.items() if not spec.partners
    ] + ["login", "passphrase"]
    candidates = texts.filter(
        any_of(CREDENTIAL_PATTERNS[kind].occurs_in(text) for kind in prefilter_kinds)
    )
    matches = F.concat(
        *(_find_pattern_matches(text, kind, spec) for kind, spec in patterns.items())
    )
    doc_matches = candidates.select("doc_key", matches.alias("matches")).distinct()

    # With a non-outer explode, Spark would run the regexes on every text before the prefilter.
    running_window = Window.partitionBy("doc_key", "kind").orderBy("pos")
    with_offsets = (
        doc_matches.select("doc_key", F.posexplode_outer("matches"))
        .select("doc_key", "pos", "col.*")
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.col("length")).over(running_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("accepted")
    )
    is_break = F.col("kind") == "break"
    scope = F.count_if(is_break).over(Window.partitionBy("doc_key").orderBy("start"))
    return with_offsets.select(
        "doc_key", scope.alias("scope"), "kind", "start", "end"
    ).filter(~is_break)


def _find_pattern_matches(text: Column, kind: str, spec: CredentialPattern) -> Column:
    """Return each match's length and preceding gap, whose running sum gives the offsets."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            spec.accepts(match).alias("accepted"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split(text, spec.pattern), 1, F.size(matches)),
        )
        return F.zip_with(matches, gaps.otherwise(matches), build_match_struct)

    return bind(F.regexp_extract_all(text, F.lit(spec.pattern), 0), zip_with_gaps)


def _link_nearby_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """Return strong matches, plus weak ones that have a partner and are not inside a strong match.

    The interval join is implemented as an equi-join on bins of ``max_gap`` characters. Few matches
    fit in a bin, so the cost is linear even for a text made up entirely of credentials.
    """

    def explode_bins(padding: int) -> Column:
        first = (F.col("start") - padding) / max_gap
        last = (F.col("end") + padding) / max_gap
        return F.explode(F.sequence(F.floor(first), F.floor(last))).alias("cell")

    start = F.col("start")
    end = F.col("end")
    kind = F.col("kind")
    other = F.col("other")
    others = matches.select(
        "doc_key", "scope", explode_bins(0), F.struct(kind, start, end).alias("other")
    )
    candidate_pairs = matches.select("*", explode_bins(max_gap)).join(
        others, ["doc_key", "scope", "cell"]
    )

    partner_rules = [
        (name, partner)
        for name, spec in CREDENTIAL_PATTERNS.items()
        for partner in spec.partners
    ]
    allowed_pairs = [
        " ".join(pair) for rule in partner_rules for pair in (rule, rule[::-1])
    ]
    gap = F.greatest(other["start"] - end, start - other["end"])
    is_linked = F.concat_ws(" ", kind, other["kind"]).isin(allowed_pairs) & gap.between(
        0, max_gap
    )
    strong_kinds = [
        name for name, spec in CREDENTIAL_PATTERNS.items() if not spec.partners
    ]
    is_covered = (
        other["kind"].isin(strong_kinds)
        & (other["start"] <= start)
        & (end <= other["end"])
    )
    with_links = candidate_pairs.groupBy("doc_key", "kind", "start", "end").agg(
        F.sort_array(F.collect_set(F.when(is_linked, other["kind"]))).alias("linked"),
        F.bool_or(is_covered).alias("covered"),
    )
    return with_links.filter(
        kind.isin(strong_kinds) | (F.size("linked") > 0) & ~F.col("covered")
    )
