"""Rule-based person name recognition using local context and corpus-wide word usage statistics.

1. Each capitalised word adjacent to another one is assigned a class. A word is *common* if the corpus has it more often
   in lower case or after an article than capitalised mid-sentence. The corpus statistics also show whether a common
   word can refer to a person, for example after a title.
2. A regex over those classes extracts the full names from each document.
3. The words of those names form a corpus-wide name lexicon, with one kind and gender per entry. Standalone occurrences
   of a lexicon word are then also tagged as names: in any document or, for a common word, only in documents that use
   it in a full name.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from patentloom.llm.columns import find_all
from patentloom.llm.pii_detection import GIVEN_NAME, SURNAME
from patentloom.llm.rare_findings import partition_by_keys
from patentloom.operators.joins import skew_safe_join
from patentloom.persistence.scratch import materialize

FEMALE, MALE = "female", "male"
GivenNames = Mapping[tuple[str, str], Sequence[str]]

#: Common given names, keyed by script and conventional gender.
GIVEN_NAMES = {
    (
        "latin",
        FEMALE,
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Isabel Jane
        Jennifer Julia Laura Linda Lisa Lucia Maria Marie Mary Olivia Priya Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        MALE,
    ): """Ahmed Antonio Bob Carlos Charles Daniel David George Hans Jacques James John Jose Joseph Juan
        Klaus Louis Luis Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        FEMALE,
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", FEMALE): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}
#: Female, male and gender-neutral titles, keyed by class code.
TITLES = {
    "F": "Mrs Ms Miss Frau Mme Mlle Sra".split(),
    "M": "Mr Herr Sr".split(),
    "T": "Dr Prof Mx".split(),
}
#: Particles that occur inside a name, and words that mark the following capitalised phrase as a thing or a place.
SURNAME_PARTICLES = ["van", "van der", "von", "de", "de la", "del", "da", "di", "bin"]
NON_PERSON_PRECEDING_WORDS = "the an our its der die das in near via use using".split()
#: Trailing context that indicates a person rather than a thing.
PERSON_CUES = [", who", " said", " says", " told", " asked", " wrote", " met"]
#: Words that mark a phrase as the name of a place, an organisation or a work.
NON_PERSON_WORDS = """new north south great grand los las san santa saint mount united national international federal royal
    supreme street avenue road square bridge tower city county state states river ocean valley island republic
    university college school institute museum hospital court council bank company group inc ltd corp foundation
    association license licence act war award chapter section figure table""".split()
#: A word with one of these English suffixes counts as common, even if it only appears in headings in the corpus.
_COMMON_SUFFIX_PATTERN = r"(?:.{5}ing|.{4}(?:ment|ness|ity)|..(?:tion|sion|ogy|ture|tive|ical|ural|ual|ware|ship))\z"
#: Additions to Spark's stop words: words that often appear capitalised next to a name but are not part of it.
NAME_ADJACENT_WORDS = """yesterday today tomorrow later meanwhile however also please dear hello hi thanks regards ask call
    contact email meet see president senator judge professor doctor author monday tuesday wednesday thursday friday
    saturday sunday jr chief director""".split()
_STOP_WORD_LANGUAGES = "english french german spanish russian".split()

#: A document is encoded as two characters per word. The first is the link code, which describes the left context:
#:   _ the previous word and a space     . an abbreviation and its dot    , a word and a comma
#:   > an article                        - other mid-sentence text        ^ the start of a sentence
#:   ! a dot that suggests a person: between spaced initials, or before a word that can refer to a person
#: The second is the class code:
#:   F M T title      i initial                G listed given name    E as G, at the end of a phrase
#:   N proper noun    n not seen elsewhere     c common               p common, but can refer to a person
#:   t article        s other ordinary word    o non-person word      H U C upper-case G, N or n, and c or p
_NEXT_NAME_PART = "[_.!][iGENncp]"
_REMAINING_NAME_PARTS = f"(?:{_NEXT_NAME_PART})*+"
_NON_PERSON_PATTERN = "(?<![FMT])(?:(?:.[Nn]|-[cp])(?:_[Nncp])*+_o|.o|>[Nncp]|(?<=t)_[Nncp])(?:_[Nncpo])*+"
_FULL_NAME_PATTERNS = [
    # Mrs. Margaret Quill
    f"(?<=[FMT])(?:[_.!][HUC](?:_[HU])*+|{_NEXT_NAME_PART}|(?<=[FM])[.!][so]){_REMAINING_NAME_PARTS}",
    # J. K. Quill, and J. Quill if the corpus has a person of that name, but not U.S. Steel or the quiz answer B. Paris
    rf"[-^_]i(?:\.i)*+!(?:i[.!])*+[GENnp]{_REMAINING_NAME_PARTS}(?!_o)",
    # Quill, John F.
    ".[NnpU],(?:E|[GH](?=_i))(?:[_.!]i)*+",
    # John Quill, and JOHN QUILL
    f".G(?:_U|{_NEXT_NAME_PART}){_REMAINING_NAME_PARTS}",
    ".H(?:[_.!]i)*+[_.!][HUC](?:_[HU])*+",
    # Tobias Quill, Tobias Brown and Rose Quill, unless the next word is a listed given name that starts its own full name
    f"(?!.._G_[GENnp])(?:.N(?:[_.!]i)*+[_.!][GENnp]|.n(?:[_.!][ic])*+[_.!][Nnp]|(?:-c|.p)_[Nn]){_REMAINING_NAME_PARTS}",
]
_PHRASE_PATTERN = f"{_NON_PERSON_PATTERN}|({'|'.join(_FULL_NAME_PATTERNS)})|.."
#: Maximum ratio of proper-noun uses to full-name uses. Above it, a word is assumed to refer mostly to something else.
_MAX_USES_PER_NAME = 100
_LOWER_CASE_WORD = r"(?<!\S)\p{Ll}++(?![^\s,.;:!?)]|\.\w)"


def add_context_features(mentions: DataFrame, given_names: GivenNames) -> DataFrame:
    """Replace each mention's context columns with a ``link`` code and the flags ``in_row``, ``closes`` and ``personal``."""
    titles = [title for class_titles in TITLES.values() for title in class_titles]

    def get_link_code(left: Column, separator: Column, right: Column) -> Column:
        is_abbreviated = (length(left) == 1) | left.isin(titles)
        code = (
            when(
                separator.isin(
                    " ", "-", *(f" {particle} " for particle in SURNAME_PARTICLES)
                ),
                "_",
            )
            .when((separator == ". ") & (length(left) == 1) & (length(right) == 1), "!")
            .when(separator.isin(".", ". ") & is_abbreviated, ".")
            .when(
                (separator == ", ")
                & lower(right).isin(_flatten_given_names(given_names)),
                ",",
            )
        )
        return when(
            (left != "") & (right != "") & ((left != right) | is_abbreviated), code
        )

    word = col("word")
    left_context = F.right("before", lit(6))
    previous_link = get_link_code(col("previous"), col("before"), word)
    context_code = when(
        left_context.rlike(rf"\b(?:{'|'.join(NON_PERSON_PRECEDING_WORDS)}) \z"), ">"
    ).when(left_context.rlike(r"[\p{Ll},] \z"), "-")
    has_cue = F.left("after", lit(7)).rlike(rf"\A(?:{'|'.join(PERSON_CUES)})\b")
    return mentions.withColumns(
        {
            "link": coalesce(previous_link, context_code, lit("^")),
            "in_row": coalesce(
                previous_link, get_link_code(word, col("after"), col("next"))
            ).isNotNull(),
            "closes": ~col("after").startswith(" ") & (col("after") != "-"),
            "personal": previous_link.isNotNull()
            & (col("previous").isin(titles) | has_cue),
        }
    ).drop("previous", "before", "after", "next")


def find_names(
    words: DataFrame, texts: DataFrame, given_names: GivenNames
) -> DataFrame:
    """Return ``doc``, ``at``, ``word``, ``kind`` and ``gender`` for the ``words`` of ``texts`` that are person names.

    ``words`` holds materialized mentions from ``add_context_features``. Gender is inferred from the titles that the
    corpus uses with the name, falling back to a feminine suffix, and is otherwise null. For names in ``given_names``,
    the listed gender takes precedence when surrogates are assigned.
    """
    words = words.withColumn("lemma", lower("word"))
    candidates = materialize(words.where("in_row"))
    usage = materialize(_count_lemma_usage(candidates.select("lemma"), words, texts))
    name_parts = materialize(
        _extract_full_names(
            candidates.join(usage, "lemma").withColumn(
                "class", _classify_word(given_names)
            )
        )
    )

    def majority_vote(value: Column, first: str, second: str) -> Column:
        margin = count_if(value == first) - count_if(value == second)
        return when(margin > 0, first).when(margin < 0, second)

    suffix_gender = when(col("lemma").rlike(r".[aаяα]\z"), FEMALE)
    lexicon = name_parts.groupBy("lemma").agg(
        coalesce(
            majority_vote(col("kind"), GIVEN_NAME, SURNAME), lit(GIVEN_NAME)
        ).alias("kind"),
        coalesce(majority_vote(col("gender"), FEMALE, MALE), suffix_gender).alias(
            "gender"
        ),
        count_if(~col("class").isin(*"iso")).alias("n_named"),
    )
    lexicon = materialize(lexicon.join(usage, "lemma"))
    name_positions = name_parts.groupBy("doc", "lemma").agg(
        collect_set("at").alias("places")
    )
    lexicon_matches = partition_by_keys(words, col("lemma"), lexicon)[0].join(
        lexicon, "lemma"
    )
    is_distinctive = ~_is_common_word() & (
        col("n_proper") <= _MAX_USES_PER_NAME * col("n_named")
    )
    is_acronym = (col("word") == upper("word")) & (length("word") < 4)
    is_standalone_name = col("places").isNotNull() | (is_distinctive & ~is_acronym)
    is_name = ((col("n_named") > 0) & is_standalone_name) | array_contains(
        "places", col("at")
    )
    names = skew_safe_join(
        lexicon_matches, name_positions, ["doc", "lemma"], "left"
    ).where(is_name)
    gender = when(col("kind") == GIVEN_NAME, col("gender")).alias("gender")
    return names.select("doc", "at", "word", "kind", gender)


def _flatten_given_names(given_names: GivenNames) -> list[str]:
    return [name.lower() for names in given_names.values() for name in names]


def _count_lemma_usage(
    lemmas: DataFrame, words: DataFrame, texts: DataFrame
) -> DataFrame:
    """Count the corpus-wide uses of each of ``lemmas`` as an ordinary word, a proper noun and a reference to a person."""
    lowercase_words = texts.select(
        explode(find_all(col("text"), _LOWER_CASE_WORD)), lit(">"), lit(False)
    )
    occurrences, _ = partition_by_keys(
        words.select("lemma", "link", "personal").union(lowercase_words),
        col("lemma"),
        lemmas,
    )
    return occurrences.groupBy("lemma").agg(
        count_if(col("link") == ">").alias("n_ordinary"),
        count_if(col("link") == "-").alias("n_proper"),
        count_if("personal").alias("n_personal"),
    )


def _is_common_word() -> Column:
    return (col("n_ordinary") > col("n_proper")) | col("lemma").rlike(
        _COMMON_SUFFIX_PATTERN
    )


def _classify_word(given_names: GivenNames) -> Column:
    word, lemma = col("word"), col("lemma")
    stop_words = [
        word
        for language in _STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    is_listed = lemma.isin(_flatten_given_names(given_names))
    is_uppercase = word == upper(word)
    title_class = coalesce(
        *[when(word.isin(class_titles), code) for code, class_titles in TITLES.items()]
    )
    non_title_class = (
        when(length(word) == 1, when(col("closes"), "i").otherwise("s"))
        .when(
            is_listed, when(is_uppercase, "H").when(col("closes"), "E").otherwise("G")
        )
        .when(lemma.isin(NON_PERSON_PRECEDING_WORDS), "t")
        .when(
            expr(
                f"lemma IN {tuple(filter(str.isalpha, stop_words + NAME_ADJACENT_WORDS))}"
            ),
            "s",
        )
        .when(lemma.isin(NON_PERSON_WORDS), "o")
        .when(
            _is_common_word(),
            when(is_uppercase, "C").when(col("n_personal") > 0, "p").otherwise("c"),
        )
        .when(is_uppercase, "U")
        .when(col("n_proper") > col("n_ordinary"), "N")
        .otherwise("n")
    )
    return coalesce(title_class, non_title_class)


def _extract_full_names(candidates: DataFrame) -> DataFrame:
    """Return one row per word of each full name, with its ``kind`` and the ``gender`` of any directly preceding title."""
    link = when((col("link") == ".") & (col("n_personal") > 0), "!").otherwise(
        col("link")
    )
    sorted_words = sort_array(
        collect_set(
            struct("at", "lemma", "class", concat(link, "class").alias("letters"))
        )
    )
    encoded_docs = candidates.groupBy("doc").agg(sorted_words.alias("words"))
    phrases, names = (
        regexp_extract_all(array_join("words.letters", ""), lit(_PHRASE_PATTERN), group)
        for group in (0, 1)
    )

    def label_phrase(phrase: Column, name: Column) -> Column:
        def label_word(codes: Column, index: Column) -> Column:
            is_last = index == octet_length(name) / 2 - 1
            is_listed_or_initial = codes.rlike("[GEHi]")
            is_leading = (index == 0) & ~is_last
            is_given_in_western_order = when(
                is_last & (index > 0), codes.endswith("i")
            ).otherwise(is_listed_or_initial | is_leading)
            is_given = when(substring(name, 3, 1) == ",", index > 0).otherwise(
                is_given_in_western_order
            )
            return when(name != "", when(is_given, GIVEN_NAME).otherwise(SURNAME))

        return transform(find_all(phrase, ".."), label_word)

    labelled_docs = encoded_docs.withColumns(
        {
            "kind": flatten(zip_with(phrases, names, label_phrase)),
            "title": array_prepend("words.class", ""),
        }
    )
    name_parts = labelled_docs.select(
        "doc", inline(arrays_zip("words", "kind", "title"))
    ).where(col("kind").isNotNull())
    gender = (
        when(col("title") == "F", FEMALE)
        .when(col("title") == "M", MALE)
        .alias("gender")
    )
    return name_parts.select(
        "doc", "words.at", "words.lemma", "words.class", "kind", gender
    )
