"""Synthetic sentences with annotated PII, for training when real data cannot be retained.

Every value is randomly generated from a format string, not taken from a real person. Some formats
are PII in any context. Others are PII only after a context cue, and also appear without one as
negative examples.
"""

import json
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tablewash.llm.personal_data import luhn_sum

# The alphabet for each placeholder in a format string. A trailing `!` is the Luhn check digit.
PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "&": digits + "abcdef",
    "~": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "*": ascii_letters + digits,
}


class PiiTemplateSpec(NamedTuple):
    """A PII type's context cues, formats that are always PII, and formats that require a cue."""

    cues: tuple[str, ...]
    plain: tuple[str, ...]
    cued: tuple[str, ...]


PII_TEMPLATES = {
    "email": PiiTemplateSpec(
        ("Write to ", "E-mail: ", "Contact "),
        (
            "~~~~.##@~~~~#.example.com",
            "~~~é~@~~~~~.example",
            "~~~~~ [at] ~~~~~~ [dot] example",
        )
        + (
            "~~~(at)example.org",
            "~~~~~~ at example dot net",
            "~~.~~~~~ AT example DOT com",
        ),
        ("~~~~~ @ example.org",),
    ),
    "ip": PiiTemplateSpec(
        ("The client ", "IP: ", "host "),
        (
            "2001:db8:&&&&:&&&:&&&&:&&&&:&&:&&&&",
            "2001:db8::&&&&:&&&",
            "fe80::&&&&:&&&&:&&&&:&&&&",
        ),
        (),
    ),
    "card": PiiTemplateSpec(
        ("Card number: ", "my Visa ", "Karte "),
        (
            "4##############!",
            "5##############!",
            "37############!",
            "4### #### #### ###!",
        )
        + ("5###-####-####-###!", "6###.####.####.###!", "37## ###### ####!"),
        ("4### #### #### ####", "5###############"),
    ),
    "phone": PiiTemplateSpec(
        ("Call me on ", "Phone: ", "Tel. ", "Fax ", "mobile "),
        (
            "+1 (%##) 555-####",
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
        )
        + ("+44 %# #### ####", "+49 %#/########", "+%# # ## ## ## ##", "+%##########")
        + ("0% ## ## ## ##", "0%# #### ####", "(0%#) #### ####", "0%## #######"),
        (
            "%#########",
            "0%#########",
            "%######",
            "%########",
            "%##-####",
            "%## ### ####",
        ),
    ),
    "national_id": PiiTemplateSpec(
        ("SSN: ", "social security number ", "Passport no. "),
        ("%##-##-####", "0##-##-####"),
        ("%########", "%## ## ####"),
    ),
    "iban": PiiTemplateSpec(
        ("IBAN ", "Pay into account "),
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "ES## #### #### #### #### ####",
        )
        + ("FR## #### #### #### #### #### ###", "NL## ^^^^ #### #### ##"),
        (),
    ),
    "birth_date": PiiTemplateSpec(
        ("Born on ", "DOB: ", "date of birth ", "geboren am "),
        (),
        ("19##-0%-1#", "200#-1#-2#", "0%/1#/19##", "1#.0%.19##", "%/%/200#"),
    ),
    "secret": PiiTemplateSpec(
        ("password=", "Password: ", 'token = "', "api_key=", "secret: '"),
        ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk_live_" + "*" * 24),
        (
            "&" * 18,
            "&" * 32,
            "&" * 40,
            "*" * 8,
            "*" * 12,
            "*" * 28,
            "~~~~~~#",
            "~~~~~~~~##",
        ),
    ),
}
NEGATIVE_TEMPLATES = (
    *(
        "1#:3#:4#",
        "0#:1#:5#",
        "978-#-###-#####-#",
        "978##########",
        "1############",
        "#.#.##",
    ),
    *(
        "%## ### ###",
        "0.######",
        "19##-20##",
        "19## 19## 20## 20##",
        "%###############",
    ),
    *(
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "~~~~~-~~~~~~-~~~-~~~~~-20##",
        "0% 1# 2#",
    ),
    *("~~~~~_~~~~~~~_~~~~~~_#", "(~~~) ~~~~~~ at example.com", "~~~~~~", "~~~~~~~~~~"),
)
NEUTRAL_PREFIXES = (
    "",
    "It was ",
    "and then, ",
    "See\n",
    "Note: ",
    "value=",
    '"',
    "in 2019 ",
)
NEGATIVE_PREFIXES = (
    "Order ",
    "Invoice no. ",
    "commit ",
    "sha256: ",
    "Tracking number ",
    "Total: $",
)
SUFFIXES = (
    "",
    ".",
    ", and so on",
    " is all.",
    '"',
    "\nNext",
    " 20260101123000",
    " 17 times",
)


def _build_templates() -> list[tuple[str | None, str, str]]:
    """Return (PII type, prefix, format) tuples. The type is None for negative examples."""
    non_pii_prefixes = NEUTRAL_PREFIXES + NEGATIVE_PREFIXES
    templates = list(product([None], non_pii_prefixes, NEGATIVE_TEMPLATES))
    for pii_type, spec in PII_TEMPLATES.items():
        templates += product([pii_type], spec.cues + NEUTRAL_PREFIXES, spec.plain)
        templates += product([pii_type], 2 * spec.cues, spec.cued)
        templates += product([None], non_pii_prefixes, spec.cued)
    return templates


def _fill_template(value_format: Column, seed: Column) -> Column:
    alphabets = map_from_arrays(
        lit(list(PLACEHOLDER_ALPHABETS)), lit(list(PLACEHOLDER_ALPHABETS.values()))
    )

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = coalesce(alphabets[symbol], symbol)
        return substring(
            alphabet, 1 + pmod(F.hash(seed, position), length(alphabet)), 1
        )

    return array_join(transform(split(value_format, ""), sample_char), "")


def generate_synthetic_examples(
    spark: SparkSession, num_variants: int = 8
) -> DataFrame:
    """Generate (text, spans) rows for `fit_pii_model`, with `num_variants` per template."""
    templates = from_json(lit(json.dumps(_build_templates())), "array<array<string>>")
    pii_type, prefix, value_format = (col("template")[i] for i in range(3))
    value = col("value")
    seed = xxhash64("id", "no")
    check_digit = pmod(-luhn_sum(concat(value, lit("0"))), 10).cast("string")
    suffix = lit(list(SUFFIXES))[pmod(seed, len(SUFFIXES)).cast("int")]
    start = length(prefix).alias("start")
    end = (length(prefix) + length(value)).alias("end")
    span = struct(pii_type.alias("kind"), start, end)
    # Exclude negative examples that happen to be valid card numbers.
    is_valid_card = value.rlike(r"^\d{4}(?: ?\d{4}){3}$") & (luhn_sum(value) % 10 == 0)
    return (
        spark.range(num_variants)
        .select("id", posexplode(templates).alias("no", "template"))
        .withColumn("value", _fill_template(value_format, seed))
        .withColumn("value", replace(value, lit("!"), check_digit))
        .filter(pii_type.isNotNull() | ~is_valid_card)
        .select(
            concat(prefix, value, suffix).alias("text"),
            when(pii_type.isNotNull(), array(span)).alias("spans"),
        )
    )
