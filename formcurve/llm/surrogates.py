"""Generate unique keyed surrogates that preserve each entity's type, script, gender and format."""

import string
from itertools import count

from pyspark.sql import DataFrame

from formcurve.functions.expressions import literal, aliased_columns
from formcurve.llm.pii_patterns import ALPHABETS, SCRIPTS
from formcurve.llm.tasks import checkpoint_rows, scratch

# Candidates per entity per attempt, and the number of attempts that preserve a value's length.
CANDIDATES_PER_ENTITY = 4
SAME_FORMAT_ATTEMPTS = 3

ENTITY_COLUMNS = ("kind", "value", "female")
NEEDS_NAME_SURROGATE = "kind IN ('given_name', 'family_name', 'street')"

# Evaluated once per value, since evaluating it per character would be quadratic in the length.
IS_HEX = "kind IN ('secret', 'ipv6', 'mac') AND value RLIKE '^[0-9A-Fa-f:-]+$'"


def assign_surrogates(entities_df: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Candidates are derived from a hash of the secret and the entity, and ``female`` selects the
    gender of given names. A candidate is rejected if it matches a real value, is already assigned,
    or collides with a higher-priority candidate. Unassigned entities are retried, with
    progressively longer candidates after the first few attempts, so surrogates stay unique even
    when a format or name list is exhausted.
    """
    with scratch() as stage:
        entities_df = stage(
            entities_df.selectExpr(*ENTITY_COLUMNS, "CAST(NULL AS STRING) AS surrogate")
        )
        for attempt in count():
            pending_df = entities_df.filter("surrogate IS NULL").drop("surrogate")
            if pending_df.isEmpty():
                return checkpoint_rows(entities_df.drop("female"))
            reserved_df = entities_df.selectExpr(
                "stack(2, value, surrogate) AS proposal"
            )
            assigned_df = (
                _generate_candidates(pending_df, secret, attempt)
                .join(reserved_df, "proposal", "left_anti")
                .groupBy("proposal")
                .agg(*aliased_columns(claim="min(struct(choice, seed, kind, value))"))
                .groupBy("claim.kind", "claim.value")
                .agg(*aliased_columns(granted="min_by(proposal, claim.choice)"))
            )
            entities_df = stage(
                entities_df.join(assigned_df, ["kind", "value"], "left").selectExpr(
                    *ENTITY_COLUMNS, "coalesce(surrogate, granted) AS surrogate"
                )
            )


def _generate_candidates(
    entities_df: DataFrame, secret: str, attempt: int
) -> DataFrame:
    """Generate candidate surrogates for each entity.

    The secret is passed as data because a literal would leak into query plans and event logs.
    """
    secret_col = entities_df.sparkSession.sql("VALUES (?)", [secret]).scalar()
    inner_hash = f"sha2(concat_ws('|', secret, kind, {attempt}, choice, value), 256)"
    extra_chars = max(attempt - SAME_FORMAT_ATTEMPTS + 1, 0)
    return (
        entities_df.selectExpr("*", f"explode(array({IS_HEX})) AS is_hex")
        .selectExpr("*", f"explode(sequence(1, {CANDIDATES_PER_ENTITY})) AS choice")
        .withColumn("secret", secret_col)
        .selectExpr(
            "* EXCEPT (secret)", f"sha2(concat(secret, {inner_hash}), 256) AS seed"
        )
        .selectExpr(
            "*", f"explode(array({_randomize_characters(extra_chars)})) AS scrambled"
        )
        .selectExpr(
            "*",
            f"explode(array(if({NEEDS_NAME_SURROGATE}, {_surrogate_name(attempt)}, NULL))) AS name",
        )
        .selectExpr(
            *("kind", "value", "choice", "seed"),
            f"""explode(array(CASE
                WHEN kind IN ('given_name', 'family_name') THEN name
                WHEN kind = 'street' THEN concat({_surrogate_house_number()}, ' ', name)
                WHEN kind = 'email' THEN {_surrogate_email()}
                WHEN kind = 'card' THEN {_surrogate_card()}
                WHEN kind = 'iban' THEN {_surrogate_iban()}
                WHEN kind = 'ipv4' THEN {_surrogate_ipv4(extra_chars)}
                WHEN kind = 'phone' THEN concat(2 + {_random_below(8, "'area'")}, substr(scrambled, 2))
                ELSE scrambled
            END)) AS proposal""",
        )
    )


def _random_below(limit: int | str, salt: str) -> str:
    """Build SQL for an integer in ``[0, limit)`` derived from the secret seed and ``salt``."""
    return f"CAST(pmod(xxhash64(seed, {salt}), {limit}) AS INT)"


def _random_choice(words: str, salt: str) -> str:
    return f"split({literal(words)}, ' ')[{_random_below(len(words.split()), salt)}]"


def _randomize_characters(extra_chars: int) -> str:
    """Build SQL that left-pads the value and randomizes each character within its alphabet."""

    def random_char(alphabet: str) -> str:
        return (
            f"substr({literal(alphabet)}, 1 + {_random_below(len(alphabet), 'i')}, 1)"
        )

    alphabet_cases = " ".join(
        f"WHEN c RLIKE {literal(pattern)} THEN {random_char(alphabet)}"
        for pattern, alphabet in ALPHABETS.items()
    )
    replacement = f"""CASE
        WHEN c BETWEEN 'a' AND 'f' AND is_hex THEN {random_char(string.ascii_lowercase[:6])}
        WHEN c BETWEEN 'A' AND 'F' AND is_hex THEN {random_char(string.ascii_uppercase[:6])}
        {alphabet_cases} ELSE c
    END"""
    characters = f"split(concat(repeat(left(value, 1), {extra_chars}), value), '')"
    return f"array_join(transform({characters}, (c, i) -> {replacement}), '')"


def _surrogate_name(n_syllables: int) -> str:
    """Build SQL that picks a name from the list for the same script and gender.

    Extra syllables are prepended so that the name's ending is preserved.
    """
    cases = []
    for script in SCRIPTS:
        base_name = f"""CASE
            WHEN kind <> 'given_name' THEN {_random_choice(script.family, "'name'")}
            WHEN female THEN {_random_choice(script.female, "'name'")}
            ELSE {_random_choice(script.male, "'name'")}
        END"""
        prefixes = [
            _random_choice(script.syllables, str(index)) for index in range(n_syllables)
        ]
        matches_script = (
            "true"
            if script is SCRIPTS[-1]
            else rf"value RLIKE r'^\p{{Is{script.name}}}'"
        )
        cases.append(
            f"WHEN {matches_script} THEN initcap(concat({', '.join([*prefixes, base_name])}))"
        )
    return f"CASE {' '.join(cases)} END"


def _surrogate_house_number() -> str:
    """Build SQL for a house number with the same digit count and no leading zero."""
    return f"concat(1 + {_random_below(9, "'house'")}, substr(substring_index(scrambled, ' ', 1), 2))"


def _surrogate_email() -> str:
    """Build SQL for an email address with the same top-level domain."""
    tld = "substring_index(value, '.', -1)"
    return f"concat(left(scrambled, length(scrambled) - length({tld})), {tld})"


def _surrogate_card() -> str:
    """Build SQL for a card number with the same network digit and a valid Luhn check digit."""
    digits = "concat(left(value, 1), substr(scrambled, 3))"
    luhn_term = "CAST(if(i % 2 = 0, translate(digit, '0123456789', '0246813579'), digit) AS INT)"
    terms = f"transform(split(reverse({digits}), ''), (digit, i) -> {luhn_term})"
    return f"concat({digits}, pmod(-aggregate({terms}, 0, (total, term) -> total + term), 10))"


def _surrogate_iban() -> str:
    """Build SQL for an IBAN with the same country code and valid check digits."""
    char_values = "transform(split(concat(substr(scrambled, 5), left(value, 2), '00'), ''), c -> {})"
    char_values = char_values.format("CAST(conv(c, 36, 10) AS INT)")
    remainder = f"aggregate({char_values}, 0, (rest, n) -> (rest * if(n > 9, 100, 10) + n) % 97)"
    return (
        f"concat(left(value, 2), lpad(98 - {remainder}, 2, '0'), substr(scrambled, 5))"
    )


def _surrogate_ipv4(fallback_level: int) -> str:
    """Build SQL for an IPv4 address with the same octet lengths.

    As ``fallback_level`` increases, allow octets of any length and finally extend the last octet.
    """
    same_length_octet = f"""CASE length(octet)
        WHEN 1 THEN 1 + {_random_below(9, "i")} WHEN 2 THEN 10 + {_random_below(90, "i")}
        ELSE 100 + {_random_below(155, "i")}
    END"""
    octet = f"1 + {_random_below(254, 'i')}" if fallback_level else same_length_octet
    octets = f"array_join(transform(split(value, '[.]'), (octet, i) -> string({octet})), '.')"
    return f"concat({octets}, left(scrambled, {max(fallback_level - SAME_FORMAT_ATTEMPTS, 0)}))"
