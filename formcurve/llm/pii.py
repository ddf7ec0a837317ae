"""Replace personally identifiable information (PII) with surrogates, in pure Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import (
    inline_rows,
    literal,
    aliased_columns,
    is_in,
    record,
)
from formcurve.llm import pii_patterns as patterns
from formcurve.llm.surrogates import assign_surrogates
from formcurve.llm.tasks import checkpoint_rows, scratch
from formcurve.operators.skew import salted_join

# Kinds whose separators are only formatting: values are compared by their digits and letters.
IS_NUMBER = is_in("kind", ("card", "iban", "phone", "ssn"))
IS_CASE_INSENSITIVE = is_in("kind", ("email", "ipv6", "mac"))
IS_FEMALE_FORM = f"kind = 'family_name' AND body RLIKE '({patterns.MALE_ENDINGS}){patterns.FEMALE_SUFFIX}$'"

# Maps each per-text column of given names to the titles used to extract those names.
TITLES_BY_GENDER = {
    "women": patterns.FEMALE_TITLES,
    "men": patterns.MALE_TITLES,
    "everyone": patterns.TITLES,
}
GENDER_VOTE = "int(array_contains(women, mention)) - int(array_contains(men, mention))"
IS_GIVEN_NAME = (
    f"{is_in('mention', patterns.given_names())} OR"
    f" (array_contains(everyone, mention) AND NOT {is_in('mention', patterns.family_names())})"
)

# Join key that distinguishes texts even when ids are null or duplicated.
TEXT_KEY = "struct(doc_id AS id, xxhash64(text) AS content) AS text_key"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``entities``, listing each mention's kind and surrogate.

    Detects street, email, IP and MAC addresses; phone, card, account and social security numbers;
    passwords, keys and web tokens; and names that follow a title or start with a listed given
    name. Each part of a detected name is also replaced everywhere else in the document. The gender
    of an unlisted given name is inferred by majority vote of the titles preceding it across the
    corpus, falling back to its ending.

    Each entity maps to one surrogate across the corpus, regardless of spacing or capitalization.
    Distinct entities get distinct surrogates, and no surrogate collides with a detected entity.
    The result is deterministic for a given ``secret`` and corpus. An entity's mentions are never
    collected in one place, and only texts containing PII are checkpointed and shuffled; the rest
    pass through in a second scan.

    Null, empty and PII-free texts are unchanged and have no entities. Duplicate rows and null ids
    are processed like any other row. All other columns are preserved, except that an existing
    ``entities`` column is replaced.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")
    input_docs = docs.drop("entities")
    entity_regex = (
        f"{patterns.WORD_START}(?:{patterns.entity_pattern()}){patterns.WORD_END}"
    )
    pii_regex = f"{entity_regex}|{patterns.person_pattern()}"
    has_mention = F.coalesce(
        F.col("text").cast("string").rlike(pii_regex), F.lit(False)
    )
    pii_docs = checkpoint_rows(input_docs.filter(has_mention))
    with scratch() as materialize:
        mentions = materialize(find_mentions(pii_docs))
        surrogates = assign_surrogates(_distinct_entities(mentions), secret)
        replacements = checkpoint_rows(
            salted_join(mentions, surrogates, ["kind", "value"], "text_key, place")
            .withColumn("body", F.expr(_format_surrogate()))
            .groupBy("text_key")
            .agg(
                *aliased_columns(
                    names="max(names)",
                    found="sort_array(collect_set(struct(place, kind, head, body, tail)))",
                )
            )
        )
    clean_docs = input_docs.filter(~has_mention).withColumn("entities", F.array())
    return clean_docs.union(_apply_replacements(pii_docs, replacements))


def _distinct_entities(mentions: DataFrame) -> DataFrame:
    """Deduplicate by ``kind`` and ``value``, flagging values that would be ``female`` given names."""
    is_female = f"""CASE
        WHEN {is_in("value", patterns.given_names())}
            THEN {is_in("value", patterns.female_names())}
        WHEN sum(gender_vote) <> 0 THEN sum(gender_vote) > 0
        ELSE value RLIKE '[{patterns.FEMALE_GIVEN_ENDINGS}]$'
    END"""
    return mentions.groupBy("kind", "value").agg(*aliased_columns(female=is_female))


def _apply_replacements(docs: DataFrame, replacements: DataFrame) -> DataFrame:
    keyed_docs = docs.selectExpr(
        TEXT_KEY, "CAST(text AS STRING) AS text", "struct(*) AS document"
    )
    segments_expr = (
        f"zip_with(split(text, {_mention_pattern()}), found,"
        " (gap, mention) -> concat_ws('', gap, mention.head, mention.body, mention.tail))"
    )
    replaced_text = F.expr(f"if(found IS NULL, text, array_join({segments_expr}, ''))")
    entity_struct = record(
        {"kind": "mention.kind", "surrogate": "concat(mention.body, mention.tail)"}
    )
    return (
        keyed_docs.join(replacements, "text_key", "left")
        .select(
            F.col("document").withField("text", replaced_text).alias("document"),
            *aliased_columns(
                entities=f"coalesce(transform(found, mention -> {entity_struct}), array())"
            ),
        )
        .select("document.*", "entities")
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention with its index (``place``), ``kind``, parts and normalized ``value``.

    The first mention of each text also carries the ``names`` that the text was searched for.
    ``gender_vote`` is 1 for a name with a female title in the text and -1 for one with a male title.
    """
    full_names_expr = (
        f"regexp_extract_all(text, {literal(patterns.person_pattern())}, 1)"
    )
    names_expr = f"array_join(array_distinct(flatten(transform({full_names_expr}, p -> split(p, '[ -]')))), '|')"
    titled_expr = f"array_distinct(regexp_extract_all(text, {literal(patterns.person_pattern())}, 0))"
    given_names_by_gender = {
        gender: f"regexp_extract_all(titled, {literal(patterns.titled_name_pattern(titles))}, 1)"
        for gender, titles in TITLES_BY_GENDER.items()
    }
    name_kind = f"if({IS_GIVEN_NAME}, 'given_name', 'family_name')"
    when_clauses = []
    for kind in patterns.ENTITY_KINDS:
        anchored_regex = literal(f"^({kind.head})({kind.body})({kind.tail})$")
        parts = {
            part: f"regexp_extract(mention, {anchored_regex}, {group})"
            for group, part in enumerate(("head", "body", "tail"), 1)
        }
        entity_struct = record({"kind": literal(kind.name)} | parts)
        when_clauses.append(f"WHEN mention RLIKE {anchored_regex} THEN {entity_struct}")
    name_struct = record(
        {"kind": name_kind, "head": "''", "body": "mention", "tail": "''"}
    )
    normalized_value = f"""CASE
        WHEN {IS_NUMBER} THEN regexp_replace(body, '[^0-9A-Z]', '')
        WHEN {IS_CASE_INSENSITIVE} THEN lower(concat(body, tail))
        WHEN {IS_FEMALE_FORM} THEN left(body, length(body) - 1)
        ELSE body
    END"""
    return (
        docs.selectExpr(TEXT_KEY, "CAST(text AS STRING) AS text")
        .selectExpr("*", inline_rows({"names": names_expr}))
        .selectExpr(
            "*",
            inline_rows(
                {"titled": f"if(names = '', '', array_join({titled_expr}, ';'))"}
            ),
        )
        .selectExpr("*", inline_rows(given_names_by_gender))
        .selectExpr(
            "text_key",
            "names",
            *given_names_by_gender,
            f"posexplode(regexp_extract_all(text, {_mention_pattern()}, 0)) AS (place, mention)",
        )
        .selectExpr(
            "text_key",
            "place",
            "if(place = 0, names, NULL) AS names",
            f"{GENDER_VOTE} AS gender_vote",
            f"inline(array(CASE {' '.join(when_clauses)} ELSE {name_struct} END))",
        )
        .selectExpr("*", f"{normalized_value} AS value")
    )


def _mention_pattern() -> str:
    """Build a SQL expression for a regex matching any entity or any of a text's ``names``.

    Spark only recompiles the regex when ``names`` changes.
    """
    regex_prefix = literal(f"{patterns.WORD_START}(?:{patterns.entity_pattern()}")
    name_alternatives = r"if(names = '', '', concat(r'|(?=\p{Lu})(?:', names, ')'))"
    return f"concat({regex_prefix}, {name_alternatives}, {literal(')' + patterns.WORD_END)})"


def _format_surrogate() -> str:
    """Build SQL that formats the surrogate with the separators, case and suffix of the mention body."""
    extra_length = "(length(surrogate) - length(value))"
    surrogate_position = "length(regexp_replace(left(body, i + 1), '[^0-9A-Z]', ''))"
    replaced_char = (
        f"if(c RLIKE '[0-9A-Z]', substr(surrogate, {surrogate_position}, 1), c)"
    )
    with_separators = (
        f"array_join(transform(split(body, ''), (c, i) -> {replaced_char}), '')"
    )
    without_tail = "left(surrogate, length(surrogate) - length(tail))"
    cased_char = r"if(substr(body, i + 1, 1) RLIKE r'\p{Lu}', upper(c), c)"
    return f"""CASE
        WHEN {IS_NUMBER} THEN concat({with_separators}, right(surrogate, {extra_length}))
        WHEN {IS_CASE_INSENSITIVE} THEN array_join(transform(split({without_tail}, ''), (c, i) -> {cased_char}), '')
        WHEN {IS_FEMALE_FORM} THEN concat(surrogate, '{patterns.FEMALE_SUFFIX}')
        ELSE surrogate
    END"""
