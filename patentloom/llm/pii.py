"""Pseudonymisation of personal data and secrets using realistic surrogates.

Each distinct entity in the corpus gets a surrogate derived from a keyed hash of its identity, so all its mentions are
replaced consistently. A candidate surrogate is regenerated if it collides with a real entity or another surrogate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from patentloom.llm.columns import document_key, find_all, let, text_or_empty
from patentloom.llm.person_names import (
    GIVEN_NAMES,
    GivenNames,
    find_names,
    add_context_features,
)
from patentloom.llm.pii_detection import (
    GIVEN_NAME,
    MENTION_PATTERN,
    SURNAME,
    find_mentions,
    classify_entity,
)
from patentloom.llm.rare_findings import with_sparse_findings
from patentloom.llm.settings import configure_corpus_session
from patentloom.llm.surrogates import (
    generate_surrogate,
    normalize_identity,
    permute_given_name,
    format_like_mention,
)
from patentloom.persistence.scratch import (
    AppendOnlyTable,
    materialize,
    materialize_scoped,
    materialize_with_count,
)

_MAX_SURROGATE_ATTEMPTS = 200


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    given_names: GivenNames = GIVEN_NAMES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the entities in each text with surrogates, and list each one's ``kind`` and ``surrogate`` in ``entities``.

    Entities are names, email addresses, phone, card, account and national id numbers, network addresses and secrets.
    The mapping from entities to surrogates is one-to-one across the corpus. A given name keeps its script and, where
    known, its gender. A name in ``given_names`` maps to another name in its group, and an initial to another letter; no
    other surrogate matches a real entity in the corpus.

    Anyone who knows ``key`` can test guesses about the original values, and it is exposed in Spark's query plans and
    event logs. A text without entities is unchanged, a null text stays null, and rows with a null or duplicate id are
    each rewritten based on their own text. Texts may be of any length, other columns pass through unless an output
    column overwrites them, and empty input produces empty output.
    """
    spark = configure_corpus_session(docs.sparkSession)
    doc_key = document_key(id_col, text_col)
    text = text_or_empty(text_col)

    def collect_document_entities() -> DataFrame:
        mentions = _classify_mentions(
            docs.select(doc_key, text.alias("text")), given_names
        )
        surrogates = assign_surrogates(
            mentions.select("kind", "identity", "gender").distinct(), key, given_names
        )
        formatted_surrogate = format_like_mention(
            col("kind"), col("mention"), col("surrogate")
        ).alias("surrogate")
        replacements = mentions.join(surrogates, ["kind", "identity"]).withColumn(
            "entity", struct("kind", formatted_surrogate)
        )
        sorted_entities = sort_array(collect_set(struct("at", "entity")))
        return replacements.groupBy("doc").agg(
            sorted_entities["at"].alias("places"),
            sorted_entities["entity"].alias("entities"),
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        surrogates = _scatter_to_array(
            result["entities"]["surrogate"], result["places"]
        )
        mentions = zip_with(
            surrogates,
            find_all(text, MENTION_PATTERN),
            lambda new, old: coalesce(new, old),
        )
        segments = zip_with(
            split(text, MENTION_PATTERN),
            mentions,
            lambda before, mention: concat_ws("", before, mention),
        )
        return {
            text_col: when(result.isNull(), col(text_col)).otherwise(
                array_join(segments, "")
            ),
            "entities": coalesce(result["entities"], array()),
        }

    return with_sparse_findings(
        docs,
        doc_key,
        materialize_scoped(spark, collect_document_entities),
        build_output_columns,
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, given_names: GivenNames
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``, which must have at most one ``gender``.

    When several entities generate the same unused value, the smallest entity gets it and the others retry. A format is
    widened after a few collisions. IPv4 addresses cannot be widened, so a corpus that contains about half of the
    address space raises an error.
    """
    kind = col("kind")
    identity = col("identity")
    surrogate_cols = ["space", "surrogate"]
    # Given names and surnames look alike, so they share a namespace to prevent collisions between them.
    namespace = when(kind == GIVEN_NAME, SURNAME).otherwise(kind)
    permuted_name = when(
        kind == GIVEN_NAME, permute_given_name(key, identity, given_names)
    )
    entities = materialize(
        entities.withColumns({"space": namespace, "surrogate": permuted_name})
    )
    assigned = AppendOnlyTable(
        entities.dropna(subset="surrogate").select(*surrogate_cols, kind, identity)
    )
    pending, n_pending = materialize_with_count(entities.where("surrogate IS NULL"))
    candidate = generate_surrogate(
        key, kind, identity, col("gender"), col("attempt"), given_names
    )
    for attempt in range(_MAX_SURROGATE_ATTEMPTS):
        if not n_pending:
            return assigned.whole().drop("space")
        used_values = entities.select("space", identity.alias("surrogate")).union(
            assigned.whole().select(*surrogate_cols)
        )
        candidates = materialize(
            pending.withColumn("attempt", lit(attempt)).withColumn(
                "surrogate", candidate
            )
        )
        accepted = (
            candidates.join(used_values, surrogate_cols, "left_anti")
            .groupBy(*surrogate_cols)
            .agg(F.min(struct(kind, identity)).alias("to"))
        )
        assigned.append(accepted.select(*surrogate_cols, "to.*"))
        pending, n_pending = materialize_with_count(
            pending.join(assigned.newest(), ["kind", "identity"], "left_anti")
        )
    raise ValueError(f"no free surrogate was found for {n_pending} entities")


def _classify_mentions(texts: DataFrame, given_names: GivenNames) -> DataFrame:
    """Return each ``mention`` to be replaced, with its position, ``kind``, ``gender`` and ``identity``."""
    candidates = materialize(add_context_features(find_mentions(texts), given_names))
    names = find_names(
        candidates.where("word != ''"), texts, given_names
    ).withColumnRenamed("word", "mention")
    entity = col("entity")
    structured_entities = candidates.where(entity != "").select(
        "doc", "at", entity.alias("mention"), classify_entity(entity).alias("kind")
    )
    mentions = names.unionByName(structured_entities, allowMissingColumns=True)
    return materialize(
        mentions.withColumn("identity", normalize_identity(col("kind"), col("mention")))
    )


def _scatter_to_array(values: Column, positions: Column) -> Column:
    """Build an array with ``values`` at the given ascending ``positions`` and nulls in between."""

    def scatter(bound_positions: Column) -> Column:
        def left_pad_with_nulls(value: Column, index: Column) -> Column:
            n_skipped = (
                get(bound_positions, index)
                - coalesce(get(bound_positions, index - 1), lit(-1))
                - 1
            )
            return array_append(
                array_repeat(lit(None).cast("string"), n_skipped), value
            )

        return flatten(transform(values, left_pad_with_nulls))

    return let(positions, scatter)
