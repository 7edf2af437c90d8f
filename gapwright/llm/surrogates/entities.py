"""Detect PII mentions in text and resolve them to entities."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from gapwright.llm.expressions import first_match, let
from gapwright.llm.surrogates.dates import DATE, iso_date
from gapwright.llm.surrogates.names import NAME_WORD, STREET_TYPES, TITLES

NUMERIC_KINDS = ("card", "ssn", "phone")
# Provider-specific access key prefixes.
KEY_PREFIX = "AKIA|ASIA|gh[pousr]_|sk-|xox[abps]-"

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_CAPITALISED = r"\p{Lu}(?:['’]?\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Patterns are tried in order. Every quantifier that can fail is bounded, so matching is linear in the text length.
PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
    "secret": rf"(?:{KEY_PREFIX})[A-Za-z\d][A-Za-z\d_-]{{15,}}+",
    "street": rf"\d{{1,5}}+ (?:{_CAPITALISED} ){{1,3}}(?:{'|'.join(STREET_TYPES)})",
}
_SECRET_NAME = "(?i:password|passwd|secret|token|api_key|apikey)"
# A value that contains a digit and is assigned to one of these names. It can only be detected from context.
_ASSIGNED_SECRET = (
    # Skip the lookbehind for short words without a digit.
    rf"""(?=[^\s"'\d]{{0,63}}+[^\s"'])(?<={_SECRET_NAME}["']? ?[=:] ?["']?)"""
    # Stop scanning for a digit at the next assignment, which is scanned separately, so matching stays linear.
    rf"""(?=[^\s"'\d]{{0,63}}+(?>[^\s"'\d]*?(?:\d|{_SECRET_NAME}[=:]))(?<=\d))"""
    # Match the whole value regardless of length, backtracking only over trailing full stops.
    r"""[^\s"',;]{5}[^\s"',;]*[^\s"',;.]"""
)
# A date only counts as PII when it follows one of these keywords.
_BIRTH_DATE = (
    rf"(?=\d)(?<=(?i:born|born on|birth|birthday|birth date|\bDOB):? )(?:{DATE})"
)
# No pattern matches a short alphabetic word, so the leading negative lookahead rejects most words early.
_FORMATTED = rf"(?!\p{{L}}{{1,15}}+[,.]?\s)(?:{'|'.join([*PATTERNS.values(), _BIRTH_DATE, _ASSIGNED_SECRET])})"
# Prefilter: every match contains one of these characters or is a key with one of these prefixes.
_TELLTALE = r"[\d@:_-]"
_PLAIN_KEY_PREFIXES = ("AKIA", "ASIA")


def has_mention(text: Column, given_names: Sequence[str]) -> Column:
    """Return whether a text contains PII, or false for null. Prefilters skip the expensive patterns for most texts."""
    passes_prefilter = reduce(
        or_, map(text.contains, _PLAIN_KEY_PREFIXES), text.rlike(_TELLTALE)
    )
    has_formatted_pii = passes_prefilter & text.rlike(f"{_START}{_FORMATTED}{_END}")
    return (has_formatted_pii | (_full_names(text, given_names) != "")).eqNullSafe(True)


def mention_pattern(text: Column, given_names: Sequence[str]) -> Column:
    """Build a per-row regular expression that matches every PII mention in the text.

    A person's name is detected as a title or a known given name followed by a capitalised word. Each word of that
    name then counts as a mention anywhere in the text, even on its own.
    """
    words = array_except(
        regexp_extract_all(_full_names(text, given_names), lit(_CAPITALISED), 0),
        lit(TITLES),
    )
    return concat(
        lit(f"{_START}(?:"), concat_ws("|", lit(_FORMATTED), words), lit(f"){_END}")
    )


def entity(mention: Column, given_names: Sequence[str]) -> Column:
    """Resolve a mention to its ``kind`` and the normalised ``identity`` shared by its variants. Null stays null."""
    kind = first_match(
        [
            *(
                (mention.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in PATTERNS.items()
            ),
            (
                mention.rlike(f"^(?:{DATE})$") & iso_date(mention).isNotNull(),
                "birth_date",
            ),
            (mention.isin(*given_names), "given_name"),
            (mention.rlike(f"^{_CAPITALISED}$"), "surname"),
        ],
        default="secret",
    )

    def build_entity(kind: Column) -> Column:
        identity = (
            when(kind.isin(*NUMERIC_KINDS), regexp_replace(mention, r"\D", ""))
            .when(kind == "iban", replace(mention, lit(" ")))
            .when(kind.isin("email", "ipv6", "surname"), lower(mention))
            .when(kind == "street", regexp_replace(mention, r" \S+$", ""))
            .when(kind == "birth_date", iso_date(mention))
            .otherwise(mention)
        )
        return struct(kind.alias("kind"), identity.alias("identity"))

    return when(mention.isNotNull(), let(kind, build_entity))


def _full_names(text: Column, given_names: Sequence[str]) -> Column:
    """Extract the full names in a text as a space-separated string.

    The search only runs if a title or given name precedes an uppercase letter. The pattern includes only the given
    names found that way in this text, so a long ``given_names`` list doesn't slow it down.
    """
    candidate_words = array_distinct(
        regexp_extract_all(text, lit(rf"({NAME_WORD})\.? (?=\p{{Lu}})"), 1)
    )

    def extract_names(prefixes: Column) -> Column:
        given_pattern = concat_ws("|", lit("(?!)"), array_except(prefixes, lit(TITLES)))
        pattern = concat(
            *(
                lit(rf"{_START}(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.?|"),
                given_pattern,
                lit(")(?: (?:"),
                given_pattern,
            ),
            lit(rf"|\p{{Lu}}\.)){{0,2}} {_CAPITALISED}{_END}"),
        )
        return when(
            size(prefixes) > 0, array_join(regexp_extract_all(text, pattern, 0), " ")
        ).otherwise("")

    return let(
        F.filter(candidate_words, lambda word: word.isin(*TITLES, *given_names)),
        extract_names,
    )
