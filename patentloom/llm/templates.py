"""Template extraction that replaces the quantities, units and names in a text with typed slots.

Each text has three variants, indexed by ``reading``: verbatim, with quantities and units masked, and with people masked
as well. Only the last is case-sensitive, so case changes cannot prevent a match on the first two. A slot's *value* is
encoded as ``#12:dollars`` for a quantity, ``#:miles`` for a standalone unit, ``@mary@jones`` for consecutive name
tokens, and ``~her`` for a pronoun, which varies with the name. Its placeholder is the prefix of that value: ``#``,
``#:``, ``@`` or ``~``.
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    try_element_at,
    when,
)

from patentloom.llm.columns import UNSPACED_SCRIPT_RANGES, find_all

PLACEHOLDERS = QUANTITY, UNIT, NAME, PRONOUN = "#", "#:", "@", "~"

#: English number words, and function words that are never treated as names.
DIGIT_WORDS = "one two three four five six seven eight nine".split()
MAGNITUDE_WORDS = "hundred thousand million billion".split()
OTHER_NUMBER_WORDS = """zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty
    forty fifty sixty seventy eighty ninety""".split()
FUNCTION_WORDS = """an and as at but by each for from he how if in is it of on she the then there they this to we what
    when where which who why with""".split()
#: Canonical unit names, each followed by its aliases. Plurals ending in "s" are added automatically.
UNITS = [
    spellings.split()
    for spellings in """second sec; minute min; hour hr; day; week; month; year; cent; dollar $; euro €; pound £ lb;
    yen ¥; milligram mg; gram g; kilogram kg; ounce oz; ton; millimeter millimetre mm; centimeter centimetre cm;
    meter metre m; kilometer kilometre km; inch inches; foot feet ft; yard; mile; milliliter ml; liter litre; gallon;
    mph; degree °; percent %""".split(
        ";"
    )
]
_CANONICAL_UNITS = {
    word + plural: words[0]
    for words in UNITS
    for word in words
    for plural in ("", "s" * word.isalpha())
}

#: Match an operator only between two operands, to exclude dashes, bullets and markup.
_OPERATOR_PATTERN = r"[-+*/^=<>×÷−](?<=(?:[\d)%]|(?<!\p{L})[a-zA-Z]) ?.)(?= ?-?(?:[\d(\p{Sc}]|[a-zA-Z](?!\p{L})))"
#: In scripts without spaces each letter is a token.
_TOKEN_PATTERN = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]++|\p{{L}}|\d++(?:[.,]\d++){{0,6}}|[\p{{Sc}}%°]|{_OPERATOR_PATTERN}"


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation grouped by first character, which is several times faster than a flat alternation."""
    groups = groupby(sorted(words), lambda word: word[0])
    return "|".join(
        rf"\Q{first}\E(?:{'|'.join(word[1:] for word in group)})"
        for first, group in groups
    )


_QUANTITY_PATTERN = (
    rf"(?i)(?<![^ ])(?:(?:(\p{{Sc}}) )?(\d[^ ]*+|{_build_alternation(DIGIT_WORDS + MAGNITUDE_WORDS + OTHER_NUMBER_WORDS)})"
    rf"(?:(?<=ty) ({_build_alternation(DIGIT_WORDS)}))?(?: ({_build_alternation(MAGNITUDE_WORDS)}))?(?: (?!\p{{Sc}} \d)({_build_alternation(_CANONICAL_UNITS)}))?"
    rf"|({_build_alternation(_CANONICAL_UNITS)}))(?![^ ])"
)
#: Match a capitalized word, or a single uppercase letter before one, as in O'Brien and John F. Quill.
_NAME_WORD_PATTERN = rf"(?=(?:[B-HJ-Z] )?\p{{Lu}}\p{{Ll}})(?!(?i:{_build_alternation(FUNCTION_WORDS)})(?![^ ]))[^ ]++"
_PERSON_PATTERN = rf"(?<![^ ])({_NAME_WORD_PATTERN})(?: (?={_NAME_WORD_PATTERN}))?"
_PRONOUN_PATTERN = r"(?i)(?<![^ ])(?:s?he|her|hi[ms])(?![^ ])"


def tokenize(text: Column) -> Column:
    return find_all(text, _TOKEN_PATTERN)


def extract_templates(texts: DataFrame, distinct: bool = False) -> DataFrame:
    """Explode ``text`` into one row per variant (``reading``), with lowercase token ``values`` and their ``template``.

    If ``distinct`` is true, skip variants that add no slots to the previous variant.
    """
    tagged = (
        texts.withColumn("plain", array_join(tokenize(col("text")), " "))
        .withColumn(
            "counted", regexp_replace("plain", _QUANTITY_PATTERN, "#$2$3$4:$1$5$6")
        )
        .withColumn(
            "named",
            regexp_replace(
                regexp_replace("counted", _PRONOUN_PATTERN, "~$0"),
                _PERSON_PATTERN,
                "@$1",
            ),
        )
    )
    tagged_cols = (
        [nullif("counted", "plain"), nullif("named", "counted")]
        if distinct
        else ["counted", "named"]
    )
    passthrough_cols = texts.drop("text").columns
    variants = tagged.select(
        *passthrough_cols,
        posexplode(array("plain", *tagged_cols)).alias("reading", "marked"),
    )
    variants = variants.where(col("marked") != "").withColumn("marked", lower("marked"))
    masked_tokens = split(regexp_replace("marked", "([#@~]:?)[^ ]*+", "$1"), " ")
    template = (
        when(col("reading") > 0, masked_tokens)
        .otherwise(col("values"))
        .alias("template")
    )
    return variants.withColumn("values", split("marked", " ")).select(
        *passthrough_cols, "reading", "values", template
    )


def slots_consistent(first: Column, second: Column) -> Column:
    """Check whether two aligned slots map query values (``asked``) to matched values (``found``) consistently.

    People must map one-to-one, although a later mention may be shortened. Equal units must map to equal units.
    Numbers are unconstrained, since equal numbers may refer to different quantities.
    """

    def names_overlap(field: str) -> Column:
        return arrays_overlap(
            *[find_all(slot[field], "[^@]+") for slot in (first, second)]
        )

    def has_same_unit(field: str) -> Column:
        units = map_from_arrays(
            lit(list(_CANONICAL_UNITS)), lit(list(_CANONICAL_UNITS.values()))
        )
        first_unit, second_unit = (
            try_element_at(units, substring_index(slot[field], ":", -1))
            for slot in (first, second)
        )
        return first_unit == second_unit

    same_person = when(first["asked"] == second["asked"], names_overlap("found"))
    names_consistent = same_person.otherwise(
        (first["found"] != second["found"]) | names_overlap("asked")
    )
    units_consistent = coalesce(
        ~has_same_unit("asked") | has_same_unit("found"), lit(True)
    )
    are_names = first["asked"].startswith(NAME) & second["asked"].startswith(NAME)
    return when(are_names, names_consistent).otherwise(units_consistent)
