"""Generate surrogates that preserve an entity's kind, script and format, from a keyed hash of its identity."""

from __future__ import annotations

import hmac
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    floor,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gapwright.llm.expressions import constant, first_match, interleave, let
from gapwright.llm.surrogates.dates import (
    interchangeable_days,
    remap_day_within_year,
    format_date_like,
)
from gapwright.llm.surrogates.entities import KEY_PREFIX, NUMERIC_KINDS
from gapwright.llm.surrogates.names import ALPHABETS, GENDERED_ENDINGS, NameLists

# After this many collisions at one length, treat the value space as exhausted and add a character to the surrogate.
ATTEMPTS_PER_LENGTH = 16
# Prefixes and suffixes copied to the surrogate: card network, phone zone, key provider, IBAN country code,
# top-level domain and gendered surname ending.
PRESERVED_PREFIXES = {
    "card": r"^\d",
    "phone": r"^\d",
    "secret": f"^(?:{KEY_PREFIX})",
    "iban": "^.{4}",
}
PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "surname": f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$",
}


def permutation_surrogate(entity: Column, secret: str, name_lists: NameLists) -> Column:
    """Return the surrogate for a given name or a date of birth, or null for any other entity.

    A large corpus contains every plausible value of these kinds, so they are permuted: a name maps to another name in
    its list, and a date to another day in its year. The permutation has no fixed points and no collisions.
    """
    kind = entity["kind"]
    identity = entity["identity"]
    surrogate_name = _build_successor_map(name_lists.values(), secret)[identity]
    surrogate_date = remap_day_within_year(
        identity, _build_successor_map(interchangeable_days(), secret)
    )
    return when(kind == "given_name", surrogate_name).when(
        kind == "birth_date", surrogate_date
    )


def candidate(entity: Column, attempt: Column, secret: str) -> Column:
    """Generate an entity's candidate surrogate identity for the given attempt number."""
    kind = entity["kind"]
    identity = entity["identity"]
    n_extra = floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")

    def extract_affix(patterns: dict[str, str]) -> Column:
        return first_match(
            (
                (kind == name, regexp_extract(identity, x, 0))
                for name, x in patterns.items()
            ),
            "",
        )

    def generate(seed: Column) -> Column:
        prefix = extract_affix(PRESERVED_PREFIXES)
        suffix = extract_affix(PRESERVED_SUFFIXES)
        body = substr(
            identity,
            length(prefix) + 1,
            length(identity) - length(prefix) - length(suffix),
        )
        padded = concat(repeat(regexp_extract(body, r"[\p{L}\d]", 0), n_extra), body)
        scrambled = concat(
            prefix, let(padded, lambda x: _scramble_characters(x, kind, seed)), suffix
        )
        return when(
            kind == "ip", _generate_ip_address(identity, seed, n_extra > 0)
        ).otherwise(let(scrambled, make_valid))

    def make_valid(value: Column) -> Column:
        corrected = {
            "card": _with_luhn(value),
            "iban": _with_mod_97(value),
            "street": regexp_replace(value, "^0", "1"),
        }
        return first_match(((kind == name, x) for name, x in corrected.items()), value)

    message = concat_ws(":", kind, attempt.cast("string"), identity)
    return let(
        sha2(concat(lit(secret), sha2(concat(lit(secret), message), 256)), 256),
        generate,
    )


def format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate identity with the separators and letter case of the original mention."""
    characters = _characters(surrogate)
    case_matched = array_join(
        zip_with(characters, _characters(mention), _match_case), ""
    )
    return (
        when(
            kind.isin(*NUMERIC_KINDS, "iban"),
            interleave(split(mention, r"[A-Z\d]"), characters),
        )
        .when(kind.isin("email", "ipv6", "surname"), case_matched)
        .when(
            kind == "street",
            concat_ws(" ", surrogate, substring_index(mention, " ", -1)),
        )
        .when(kind == "birth_date", format_date_like(mention, surrogate))
        .otherwise(surrogate)
    )


def _build_successor_map(groups: Iterable[Sequence[str]], secret: str) -> Column:
    """Map each value to its cyclic successor within its group, ordered by HMAC. Single-value groups are skipped."""
    successors = {}
    for values in groups:
        cycle = sorted(
            values,
            key=lambda value: hmac.digest(secret.encode(), value.encode(), "sha256"),
        )
        if len(cycle) > 1:
            successors |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return constant(successors, "map<string, string>")


def _characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _match_case(character: Column, model: Column) -> Column:
    return when(model.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def _scramble_characters(text: Column, kind: Column, seed: Column) -> Column:
    """Replace each letter and digit with one from the same alphabet. Hex keys and addresses stay hexadecimal."""

    def replace_char(character: Column, position: Column, is_hex: Column) -> Column:
        cases = (
            (lower(character).rlike(pattern), letters)
            for pattern, letters in ALPHABETS.items()
        )
        alphabet = first_match(
            [(is_hex & character.rlike("[a-fA-F]"), "abcdef"), *cases], character
        )
        sampled = let(
            alphabet,
            lambda x: substr(x, pmod(xxhash64(seed, position), length(x)) + 1, lit(1)),
        )
        return _match_case(sampled, character)

    return let(
        kind.isin("secret", "ipv6") & text.rlike(r"^[\p{XDigit}:-]+$"),
        lambda is_hex: array_join(
            transform(_characters(text), lambda x, i: replace_char(x, i, is_hex)), ""
        ),
    )


def _generate_ip_address(
    identity: Column, seed: Column, allow_any_width: Column
) -> Column:
    def generate_octet(digits: Column, position: Column) -> Column:
        width = when(allow_any_width, 0).otherwise(length(digits))
        min_value = lit([0, 1, 10, 100])[width]
        n_values = lit([256, 9, 90, 155])[width]
        return (min_value + pmod(xxhash64(seed, position), n_values)).cast("string")

    return array_join(transform(split(identity, r"\."), generate_octet), ".")


def _with_luhn(number: Column) -> Column:
    payload = left(number, length(number) - 1)
    digits = _characters(reverse(payload)).cast("array<int>")
    weighted = transform(
        digits, lambda x, i: when(i % 2 == 1, x).when(x < 5, 2 * x).otherwise(2 * x - 9)
    )
    check_digit = pmod(-aggregate(weighted, lit(0), lambda acc, x: acc + x), lit(10))
    return concat(payload, check_digit.cast("string"))


def _with_mod_97(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    numbers = transform(
        _characters(concat(account, country, lit("00"))),
        lambda x: conv(x, 36, 10).cast("int"),
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
