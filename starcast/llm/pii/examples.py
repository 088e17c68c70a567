"""Synthetic labelled sentences for training when no annotated text is available."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    get,
    instr,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
)

from starcast.llm.expressions import let
from starcast.llm.pii.candidates import luhn_remainder

# Each placeholder in a format is replaced with a random character from its alphabet.
PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "^": "23456789",
    "*": "abcdefghijklmnopqrstuvwxyz",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "~": "0123456789abcdef",
}
# Used as the last character of a format, and replaced with the Luhn check digit.
CHECK_DIGIT_PLACEHOLDER = "!"


@dataclass(frozen=True)
class ExampleTemplate:
    """Value formats for a PII `kind`, and sentences in which `_` marks where the value goes.

    An empty `kind` denotes hard negatives. `formats` and `sentences` are `|`-delimited lists.
    """

    kind: str
    formats: str
    sentences: str


NEUTRAL_CONTEXTS = (
    "_|and then _ was all it said|Here it is: _.|They gave us _, nothing more|(see _)"
)
TEMPLATES = (
    ExampleTemplate(
        "email",
        "*****[at]******[dot]com|****.**** (at) *****.org|****## at ***** dot net"
        "|**é***@*****.fr|***** @ ******.com|*ü**.##@****#.*******.com|***[at]****.**.uk",
        f"{NEUTRAL_CONTEXTS}|Email me: _|You can reach her at _.",
    ),
    ExampleTemplate(
        "email",
        "***** at ******.com|****.**## at ****.org",
        "E-mail: _|Please write to _.",
    ),
    ExampleTemplate(
        "",
        "***** at ******.com|**** at ****.txt|***** at www.*****.org|*****@#.##.#|**** @ ##.##"
        "|**** @ *****|*****@latest|**** @******",
        f"{NEUTRAL_CONTEXTS}|It is available _ now|To install _, type this",
    ),
    ExampleTemplate(
        "ip",
        "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~|fe80::~~~~:~~~~:~~~~:~~~~|2a0#:~~~~:~~::~~"
        "|1##[.]##[.]1##[.]##|##.1##.##[.]#|1##.##.#.1##",
        f"{NEUTRAL_CONTEXTS}|Login from _ failed|The client _ connected",
    ),
    ExampleTemplate(
        "",
        "1#:3#:0#|#:2#:5#|#:#:#|0#:1#:4#:###|~~:~~:~~:~~:~~:~~|^.9##.###.###|##.#.8##.#",
        f"{NEUTRAL_CONTEXTS}|It ended at _ sharp|We are on build _",
    ),
    ExampleTemplate(
        "card",
        "4##############!|5##############!|4### #### #### ###!|5###-####-####-###!"
        "|4###.####.####.###!|37## ###### ####!|37############!|6011###########!",
        f"{NEUTRAL_CONTEXTS}|Card _ 0#/2# ###|_ 1#/2#|Call +1 ^## 555 #### _ today",
    ),
    ExampleTemplate(
        "card",
        "4###############|5### #### #### ####|####-####-####-####|################",
        "My card number is _.|Visa: _|Charge the credit card _ today|Numéro de carte _",
    ),
    ExampleTemplate(
        "",
        "################|############|1############|##################|#######|#########"
        "|####-####-####-####|###-###-####|###-##-####|978-#-##-######-#|&&##########",
        "Your order _ has shipped|Tracking number: _|See invoice _.|Serial no. _|ISBN _",
    ),
    ExampleTemplate(
        "",
        "1############|1#################|^######|^#######|^########|20##-0#-1#|1#.0#.20##"
        "|0#/2#/19##|19##-20##|#.#######|^ ### ###|## ## ## #|19## 19## 20## 20##|1#########",
        f"{NEUTRAL_CONTEXTS}|It had _ views|It cost $_ in all",
    ),
    ExampleTemplate(
        "",
        "################|^##-###-####|0#########",
        "site.example/item/_|id=_&x|lot A-_-B",
    ),
    ExampleTemplate(
        "phone",
        "(###) ###-####|^##-###-####|^##.###.####|+1 (###) 555-####|+1 ^## ### ####"
        "|0# ## ## ## ##|0## #### ####|0### ######|0###/######|(0#) #### ####",
        f"{NEUTRAL_CONTEXTS}|Call me on _.|Tel: _|Fax _ 1##.##.1##.##|_ 4###############",
    ),
    ExampleTemplate(
        "phone",
        "^#########|^##-####|0#########|^## ### ###|^## ## ## ##",
        "Phone: _|Call _ after six|Her mobile is _.|Telefon _|Teléfono: _",
    ),
    ExampleTemplate(
        "ssn",
        "###-##-####",
        f"{NEUTRAL_CONTEXTS}|SSN: _|His social security number is _.",
    ),
    ExampleTemplate(
        "ssn", "#########|### ## ####", "SSN _|Social security no. _ on file"
    ),
    ExampleTemplate(
        "iban",
        "DE## #### #### #### #### ##|GB## &&&& #### #### #### ##|NL##&&&&##########"
        "|FR#########################|ES## #### #### #### #### ####",
        f"{NEUTRAL_CONTEXTS}|IBAN: _|Transfer it to _.",
    ),
    ExampleTemplate("", "&&##&&##&&##|&&##########|&&## #### ####", NEUTRAL_CONTEXTS),
)


def synthetic_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and `spans`, each with one fake PII value or hard negative."""

    def random_choice(options: Column, salt: str) -> Column:
        return get(options, pmod(F.hash("id", lit(seed), lit(salt)), size(options)))

    def fill_placeholders(pattern: Column) -> Column:
        alphabets = create_map(
            *(lit(part) for pair in PLACEHOLDER_ALPHABETS.items() for part in pair)
        )

        def fill_char(char: Column, position: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, char), char)
            index = pmod(F.hash("id", lit(seed), position), length(alphabet))
            return alphabet.substr(index + 1, lit(1))

        return array_join(
            transform(regexp_extract_all(pattern, lit("."), 0), fill_char), ""
        )

    def with_check_digit(value: Column) -> Column:
        remainder = luhn_remainder(
            replace(value, lit(CHECK_DIGIT_PLACEHOLDER), lit("0"))
        )
        return replace(
            value,
            lit(CHECK_DIGIT_PLACEHOLDER),
            pmod(-remainder, lit(10)).cast("string"),
        )

    templates = array(*(lit([t.kind, t.formats, t.sentences]) for t in TEMPLATES))
    template = col("template")
    samples = (
        spark.range(count)
        .select("id", random_choice(templates, "template").alias("template"))
        .select(
            template[0].alias("kind"),
            let(
                fill_placeholders(random_choice(split(template[1], r"\|"), "format")),
                with_check_digit,
            ).alias("value"),
            fill_placeholders(
                random_choice(split(template[2], r"\|"), "sentence")
            ).alias("sentence"),
        )
    )
    start = instr("sentence", "_") - 1
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return samples.select(
        replace("sentence", lit("_"), "value").alias("text"),
        F.filter(array(span), lambda labelled_span: labelled_span["kind"] != "").alias(
            "spans"
        ),
    )
