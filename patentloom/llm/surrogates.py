"""Column expressions for keyed, format-preserving pseudonymization of entities.

The non-identifying parts of a mention are preserved: country codes, top-level domains, gendered surname suffixes and
punctuation in numbers. The remainder is the entity's *identity*, which is replaced with a generated surrogate.
"""

import hashlib
import hmac
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    get,
    left,
    lit,
    lower,
    lpad,
    map_from_arrays,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from patentloom.llm.columns import find_all, let
from patentloom.llm.person_names import FEMALE, MALE, GivenNames
from patentloom.llm.pii_detection import (
    CARD,
    DEVICE,
    EMAIL,
    GIVEN_NAME,
    IBAN,
    IP,
    KEY_BEGIN,
    KEY_END,
    KEY_PREFIX,
    NATIONAL_ID,
    PHONE,
    SECRET,
    SURNAME,
)

#: Suffixes of Slavic and Greek surnames that mark gender.
_GENDERED_SUFFIXES = (
    "ova eva ska ov ev ski ова ева ина ая ов ев ин ий ου ος ης ας".split()
)
#: Suffixes for synthetic given names, by script and gender.
_GIVEN_NAME_SUFFIXES = {
    ("latin", FEMALE): "a",
    ("latin", MALE): "o",
    ("cyrillic", FEMALE): "а",
    ("cyrillic", MALE): "ий",
    ("greek", FEMALE): "α",
    ("greek", MALE): "ος",
}
_INITIALS = ascii_lowercase, "абвгдежзиклмнопрстуфхэюя", "αβγδεζηθικλμνξοπρστυφχψω"

#: Regex per entity kind, with three capture groups: preserved prefix, core and preserved suffix.
_PART_PATTERNS = {
    EMAIL: r"^()(.*)(\.\p{L}+)$",
    PHONE: r"^(\+\d{1,3}(?=\D)|\+\d|)(.*)()$",
    SECRET: rf"\A((?:{KEY_BEGIN}|{KEY_PREFIX})(?=\W*+\w)|)(.*?)({KEY_END}|)\z",
    SURNAME: rf"^()(.{{2,}}?)({'|'.join(_GENDERED_SUFFIXES)}|)$",
}
#: Entity kinds whose identity ignores punctuation or case, respectively.
_PUNCTUATED_KINDS = (CARD, IBAN, NATIONAL_ID, PHONE)
_CASE_INSENSITIVE_KINDS = (DEVICE, EMAIL, GIVEN_NAME, SURNAME)

#: Each character is resampled from the alphabet of the first matching character class. Words keep their script and
#: stay pronounceable, and hexadecimal codes stay hexadecimal.
_CONSONANTS = "bcdfghjklmnprstvwz"
_WORD_ALPHABETS = {
    r"\d": digits,
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{IsLatin}": _CONSONANTS,
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρστφχ",
    r"\p{IsHan}": "山川林海天星云月明华文安",
    r"\p{IsHiragana}": "かきこさしたとなのはまみやゆり",
    r"\p{IsKatakana}": "カキコサシタトナノハマミヤユリ",
    r"\p{IsHangul}": "가나다라미민서수아영은재준지현",
    r"[\p{IsArabic}&&\p{L}]": "بتجحدرسعفقكلمنه",
    r"[\p{IsHebrew}&&\p{L}]": "אבגדהזחטלסעקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमरलवसह",
    r"[\p{IsThai}&&\p{L}]": "กคงจชดตนบปพมรลว",
    r"\p{L}": _CONSONANTS,
}
_CODE_ALPHABETS = {
    r"\d": digits,
    "[a-f]": "abcdef",
    "[A-F]": "ABCDEF",
    r"\p{Lu}": "GHIJKLMNOPQRSTUVWXYZ",
    r"\p{L}": "ghijklmnopqrstuvwxyz",
}
#: Number of collisions after which a format is considered exhausted and the surrogate may grow by another character.
_ATTEMPTS_PER_FORMAT = 8
#: Number of attempts to sample a listed name of the same script and gender before falling back to a synthetic name.
_ATTEMPTS_FROM_LIST = 3


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def normalize_identity(kind: Column, mention: Column) -> Column:
    """Return the normalized identity shared by all mentions of an entity, regardless of formatting."""
    core = _extract_part(kind, mention, 2)
    unpunctuated = regexp_replace(core, r"\W", "")
    return (
        when(kind.isin(*_PUNCTUATED_KINDS), unpunctuated)
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), lower(core))
        .otherwise(core)
    )


def format_like_mention(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's prefix, suffix, punctuation and casing to a surrogate identity."""
    core = _extract_part(kind, mention, 2)

    def fill_next_character(acc: Column, character: Column) -> Column:
        is_word_char = character.rlike(r"\w")
        output = concat(
            acc[0], when(is_word_char, left(acc[1], lit(1))).otherwise(character)
        )
        return array(output, substr(acc[1], 1 + is_word_char.cast("int")))

    def match_case(new: Column, old: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    punctuated = array_join(
        aggregate(
            _split_characters(core), array(lit(""), surrogate), fill_next_character
        ),
        "",
    )
    case_matched = array_join(
        zip_with(_split_characters(surrogate), _split_characters(core), match_case), ""
    )
    formatted = (
        when(kind.isin(*_PUNCTUATED_KINDS), punctuated)
        .when(kind.isin(GIVEN_NAME, SURNAME) & (core == upper(core)), upper(surrogate))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), case_matched)
        .otherwise(surrogate)
    )
    return concat(
        _extract_part(kind, mention, 1), formatted, _extract_part(kind, mention, 3)
    )


def permute_given_name(key: bytes, name: Column, given_names: GivenNames) -> Column:
    """Map a listed name or initial to its successor in a keyed cyclic permutation, or to null if it has none.

    Names are permuted within their script and gender.
    """
    successors = {}
    for names in [*_INITIALS, *given_names.values()]:
        unmapped = {name.lower() for name in names} - successors.keys()
        cycle = sorted(
            unmapped,
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        successors |= zip(cycle, cycle[1:] + cycle[:1])
    return nullif(
        try_element_at(
            map_from_arrays(
                _to_array_literal(successors), _to_array_literal(successors.values())
            ),
            name,
        ),
        name,
    )


def generate_surrogate(
    key: bytes,
    kind: Column,
    identity: Column,
    gender: Column,
    attempt: Column,
    given_names: GivenNames,
) -> Column:
    """Generate a candidate surrogate in the identity's format, preserving card number and IBAN checksums."""

    def generate_from_seed(seed: Column) -> Column:
        n_extra = floor(attempt / _ATTEMPTS_PER_FORMAT).cast("int")
        padding = when(kind.isin(GIVEN_NAME, SURNAME), identity).otherwise("0")
        template = concat(identity, left(repeat(padding, n_extra), n_extra))
        code, word = (
            _randomize_characters(template, seed, alphabets)
            for alphabets in (_CODE_ALPHABETS, _WORD_ALPHABETS)
        )
        return (
            when(kind == IP, _randomize_ip_address(identity, seed, n_extra == 0))
            .when(
                kind == CARD,
                let(code, lambda randomized: _build_card_number(identity, randomized)),
            )
            .when(
                kind == IBAN,
                let(code, lambda randomized: _build_iban(identity, randomized)),
            )
            .when(
                kind == GIVEN_NAME,
                let(
                    word,
                    lambda randomized: _generate_given_name(
                        randomized, gender, seed, attempt, given_names
                    ),
                ),
            )
            .when(kind.isin(EMAIL, SURNAME), word)
            .otherwise(code)
        )

    return let(
        hmac_sha256(key, concat_ws(" ", kind, attempt, identity)), generate_from_seed
    )


def _to_array_literal(words: Iterable[str]) -> Column:
    return split(lit("\n".join(words)), "\n")


def _generate_given_name(
    synthetic_name: Column,
    gender: Column,
    seed: Column,
    attempt: Column,
    given_names: GivenNames,
) -> Column:
    def matches_group(script: str, group_gender: str) -> Column:
        return (gender == group_gender) & synthetic_name.rlike(rf"\A\p{{Is{script}}}")

    sampled_names = [
        when(
            matches_group(*group),
            lower(
                get(
                    _to_array_literal(names),
                    _seeded_random_int(len(names), seed, lit(-1)),
                )
            ),
        )
        for group, names in given_names.items()
        if names
    ]
    stem = regexp_replace(synthetic_name, r"(?<=..)[aeiouаеиоуαεηιο]+\z", "")
    suffixed_names = [
        when(matches_group(*group), concat(stem, lit(suffix)))
        for group, suffix in _GIVEN_NAME_SUFFIXES.items()
    ]
    return coalesce(
        *[when(attempt < _ATTEMPTS_FROM_LIST, name) for name in sampled_names],
        *suffixed_names,
        synthetic_name,
    )


def _extract_part(kind: Column, mention: Column, group: int) -> Column:
    parts = [
        when(kind == name, regexp_extract(mention, f"(?s){pattern}", group))
        for name, pattern in _PART_PATTERNS.items()
    ]
    return coalesce(*parts, mention if group == 2 else lit(""))


def _split_characters(text: Column) -> Column:
    return find_all(text, "(?s).")


def _seeded_random_int(bound: Column | int, seed: Column, position: Column) -> Column:
    return pmod(xxhash64(seed, position), bound).cast("int")


def _randomize_characters(
    text: Column, seed: Column, alphabets: Mapping[str, str]
) -> Column:
    def randomize_character(character: Column, position: Column) -> Column:
        choices = [
            when(
                character.rlike(char_class),
                substring(
                    lit(alphabet),
                    1 + _seeded_random_int(len(alphabet), seed, position),
                    1,
                ),
            )
            for char_class, alphabet in alphabets.items()
        ]
        return coalesce(*choices, character)

    return array_join(transform(_split_characters(text), randomize_character), "")


def _randomize_ip_address(
    address: Column, seed: Column, preserve_lengths: Column
) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        length = when(preserve_lengths, F.length(octet))
        return (
            when(length == 1, _seeded_random_int(10, seed, position))
            .when(length == 2, 10 + _seeded_random_int(90, seed, position))
            .when(length == 3, 100 + _seeded_random_int(156, seed, position))
            .otherwise(_seeded_random_int(256, seed, position))
        ).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _build_card_number(original: Column, randomized: Column) -> Column:
    """Build a card number that keeps the first digit (card network) and sets the last to preserve the Luhn checksum."""

    def luhn_sum(number: Column) -> Column:
        weighted_digits = transform(
            _split_characters(reverse(number)),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        return aggregate(
            weighted_digits,
            lit(0),
            lambda total, n: total + when(n > 9, n - 9).otherwise(n),
        )

    body = concat(
        left(original, lit(1)), substring(randomized, 2, F.length(randomized) - 2)
    )
    return concat(
        body,
        pmod(luhn_sum(original) - luhn_sum(concat(body, lit("0"))), 10).cast("string"),
    )


def _build_iban(original: Column, randomized: Column) -> Column:
    """Build an IBAN with the original country code and recomputed ISO 13616 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    country = left(original, lit(2))
    account = substr(randomized, lit(5))
    check_digits = 98 - aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)
