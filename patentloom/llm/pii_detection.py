"""Regex patterns for detecting personal data, secrets and capitalised words that could be names.

Every pattern matches to the end of its entity, regardless of length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    regexp_replace,
    replace,
    sequence,
    split,
    when,
)

from patentloom.llm.columns import UNSPACED_SCRIPT_RANGES

EMAIL = "email"
IP = "ip"
DEVICE = "device"
CARD = "card"
IBAN = "iban"
NATIONAL_ID = "national_id"
PHONE = "phone"
SECRET = "secret"
GIVEN_NAME = "given_name"
SURNAME = "surname"

#: Config keys whose values are secrets, and the prefixes of well-known access keys.
PASSWORD_KEYWORDS = "password passwd passphrase pwd".split()
SECRET_KEYWORDS = [
    *PASSWORD_KEYWORDS,
    *"token secret apikey api_key api-key access_key secret_key private_key".split(),
]
KEY_PREFIX = r"AKIA|ASIA|AIza|gh[opsu]_|sk-|sk_live_|xox[abps]-"
#: The header and footer lines of a PEM private key.
KEY_BEGIN, KEY_END = (
    rf"-----{marker} [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
    for marker in ("BEGIN", "END")
)

#: Scripts that put no delimiter around embedded text. A switch to one of these scripts ends an entity.
_UNDELIMITED_SCRIPTS = rf"{UNSPACED_SCRIPT_RANGES}\uac00-\ud7af"
_LETTER = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNDELIMITED_SCRIPTS}]]]"
_WORD_CHAR = rf"[\w{_LETTER}]"
_START = rf"(?<!{_WORD_CHAR})"
_END = rf"(?!{_WORD_CHAR})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}{1,4}"
_CAPITALISED_WORD = rf"\p{{Lu}}(?:['’]\p{{Lu}}(?=\p{{L}}{{2}}))?{_LETTER}*+"
_UNDELIMITED_WORD = rf"(?<![{_UNDELIMITED_SCRIPTS}])[{_UNDELIMITED_SCRIPTS}]++"

#: The standalone pattern for each entity kind. The first match takes precedence.
_ENTITY_PATTERNS = {
    EMAIL: (
        rf"(?:(?<!{_WORD_CHAR}[.%+-]){_WORD_CHAR}[{_WORD_CHAR}.%+-]*+|{_UNDELIMITED_WORD})"
        rf"@(?:[\p{{L}}\p{{N}}-]++\.){{1,126}}(?:{_LETTER}{{2,}}+|{_UNDELIMITED_WORD})"
    ),
    IBAN: r"[A-Z]{2}\d{2}(?=[ A-Z]{0,6}\d)(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    DEVICE: rf"(?={_HEX}:)(?=[A-Fa-f:]{{0,38}}\d)(?:{_HEX}(?::{_HEX}){{5,7}}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})",
    SECRET: (
        rf"(?:{KEY_PREFIX})(?=[a-z_-]*+[A-Z\d])[\w-]{{16,}}+"
        rf"|{KEY_BEGIN}(?=\W*+(?!END )\w)(?:(?:[^-]++|-(?!----))++{KEY_END}|(?:\s++[\w+/=]++(?! ))++)"
    ),
}
_NUMERIC_ENTITY_PATTERNS = {
    IP: rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    CARD: r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    NATIONAL_ID: r"\d{3}-\d{2}-\d{4}",
    PHONE: (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}"
    ),
}


def _assignment_lookbehind(keywords: list[str], assignment_pattern: str) -> str:
    return rf"""(?<=(?i:{"|".join(keywords)})["']?{assignment_pattern})"""


#: A quoted value extends to its closing quote. An unquoted value extends to whitespace, excluding trailing punctuation,
#: and counts as a secret if it contains a digit, directly follows an equals sign, or follows a password keyword and is
#: not a phrase. The cheap lookbehind for an assignment comes first because the keyword lookbehind is slow.
_ASSIGNED_SECRET = (
    rf"""(?<=[=:"']|[=:] ){_assignment_lookbehind(SECRET_KEYWORDS, """ {0,2}[=:] {0,2}["']?""")}(?=[^\s"'\w]*+\w)"""
    r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')"""
    rf"""|(?:(?=[^\s\d]*+\d)|(?<=\w=)(?!=)|{_assignment_lookbehind(PASSWORD_KEYWORDS, " {0,2}[=:] {0,2}")}(?!\w++ ++\w))"""
    r"""\S*[^\s.,;:)\]}"'])"""
)
_ANY_ENTITY_PATTERN = "|".join(
    [
        _ASSIGNED_SECRET,
        *_ENTITY_PATTERNS.values(),
        rf"(?=[\d+(])(?:{'|'.join(_NUMERIC_ENTITY_PATTERNS.values())})",
    ]
)

#: A *mention* is either a fixed-format entity (capture group 1) or a capitalised word (capture group 2).
MENTION_PATTERN = rf"{_START}(?:({_ANY_ENTITY_PATTERN})|({_CAPITALISED_WORD})){_END}"


def find_mentions(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per mention, with its index in ``at`` and its value in ``entity`` or ``word``.

    The unused column of the two is empty. ``before`` and ``after`` hold the surrounding text up to the adjacent
    mentions, and ``previous`` and ``next`` hold those mentions if they are words.
    """
    # The patterns treat NUL and SOH alike, so replacing NUL with SOH frees it for use as the split delimiter.
    delimited = regexp_replace(
        replace("text", lit("\x00"), lit("\x01")), MENTION_PATTERN, "\x00$1\x00$2\x00"
    )
    split_texts = texts.withColumn("pieces", split(delimited, "\x00"))
    last_index = expr("size(pieces) div 3 - 1").cast("int")
    mentions = split_texts.withColumn(
        "at", explode(when(last_index >= 0, sequence(lit(0), last_index)))
    )
    offsets = {
        "previous": -1,
        "before": 0,
        "entity": 1,
        "word": 2,
        "after": 3,
        "next": 5,
    }
    mention_cols = [
        get("pieces", 3 * col("at") + offset).alias(name)
        for name, offset in offsets.items()
    ]
    return mentions.select(*texts.drop("text").columns, "at", *mention_cols)


def classify_entity(entity: Column) -> Column:
    matched_kinds = [
        when(entity.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in (_ENTITY_PATTERNS | _NUMERIC_ENTITY_PATTERNS).items()
    ]
    return coalesce(*matched_kinds, lit(SECRET))
