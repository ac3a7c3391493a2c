"""Synthetic training data for teams without labels: fake PII injected into their own corpus.

Corpus lines provide in-domain examples of ordinary text. All values are randomly generated rather
than taken from real people. Hard negatives such as dates, versions and prices are also injected,
without a label.
"""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.pii.patterns import Span

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template placeholders: each expands to one random character, and "~" to a short random word.
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
    "&": "0123456789abcdef",
}

# Maps each PII kind to (value templates, context templates).
_FORMATS_BY_KIND = {
    "email": (
        ["~@~.~", "~.~@~.~", "~.##@~#.~.~", "^~_~#@~-~.~"],
        ["{}", "<{}>", "mail {}"],
    ),
    "ip": (
        ["1##.1##.##.1##", "##.#.1##.##", "1##.##.#.#"],
        ["{}", "host {}", "from {}"],
    ),
    "card": (
        ["4" + "#" * 15, "5### #### #### ####", "4###-####-####-####"],
        ["{}", "card {}", "card number: {}"],
    ),
    "phone": (
        [
            "+1 (###) 555-####",
            "(###) 555-####",
            "###-555-####",
            "###.555.####",
            "+## ## #### ####",
        ],
        ["{}", "{}", "call {}", "Phone: {}", "tel. {}"],
    ),
    "national_id": (["###-##-####"], ["{}", "SSN {}", "ssn: {}"]),
    "secret": (
        [
            "&" * 32,
            "&" * 40,
            "&" * 64,
            "*" * 24,
            "*" * 40,
            "^^^^#^#^^##^^^#^^#^^",
            "~_" + "*" * 30,
        ],
        [
            'token = "{}"',
            "token={}",
            "api_key = '{}'",
            '"secret": "{}"',
            "password: {}",
            "Bearer {}",
        ],
    ),
    "name": (
        ["^~ ^~"],
        ["Mr. {},", "Mrs. {},", "Ms. {},", "Dr. {},", "name is {}.", "Name: {};"],
    ),
    "address": (
        ["### ^~ Street", "## ^~ Avenue", "#### ^~ Road", "# ^~ Lane"],
        ["{}", "lives at {},", "Address: {}"],
    ),
}
_HARD_NEGATIVES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#.##",
        "$#,###.##",
        "##%",
        "(####)",
        "pp. ###-###",
    ),
    *(
        "20##-0#-1#",
        "1#/0#/20##",
        "1#:3#",
        "20##-20##",
        "## ## ##",
        "### ~",
        "^~ ##, 20##",
    ),
    *(
        "v#.#.#",
        "Version #.#.",
        "version #.",
        "^^ ^^-^^ #.#.",
        "^^^ ^~",
        "^~ ^~",
        "^~ ^~ ^~,",
    ),
    *(
        "https://~.~.~/~/####",
        "~/~/~.~",
        "~_~_~",
        "~ = ##",
        '~ = "~"',
        "commit " + "&" * 40,
    ),
    *(
        "the token is",
        "a password",
        "the secret of",
        "the name of",
        "the card",
        "^^^^^ ^^^^^^^!",
    ),
]
_LINE_CHARACTERS = 160


def bootstrap_examples(docs: DataFrame, count: int = 3000, seed: int = 0) -> DataFrame:
    """Generate ``count`` training examples with ``text`` and labelled ``spans``.

    The surrounding text comes from short snippets of up to ``count`` sampled documents, excluding
    snippets with a digit or an ``@``. Any names already in a snippet are not labelled. If ``docs``
    is empty, the examples contain only generated text.
    """
    snippet = F.substring_index(
        F.left(docs["text"].cast("string"), F.lit(_LINE_CHARACTERS)), "\n", 1
    )
    sample = (
        docs.select(snippet.alias("line"))
        .where(~F.col("line").rlike("[0-9@]"))
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "line"))
        .limit(count)
    )
    lines = [line for (line,) in sample.collect()] or [""]
    rng = Random(seed)
    rows = [_inject_value(lines[i % len(lines)].split(), rng) for i in range(count)]
    return docs.sparkSession.createDataFrame(rows, LABELLED_SCHEMA)


def _augment_words(words: list[str], rng: Random) -> list[str]:
    """Randomly title-case, uppercase or repeat words so capitals alone don't signal a name."""
    punctuated = (word + rng.choice(["", ".", ","]) for word in words[:3])
    repeated = [word for word in punctuated for _ in range(rng.randint(2, 20))]
    variants = [
        words,
        map(str.title, words),
        map(str.upper, words),
        map(str.title, repeated),
    ]
    return list(*rng.choices(variants, weights=[14, 2, 1, 3]))


def _inject_value(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    words = _augment_words(words, rng)
    for _ in range(rng.randrange(3)):
        words.insert(
            rng.randint(0, len(words)), _fill_template(rng.choice(_HARD_NEGATIVES), rng)
        )
    if rng.random() < 0.3:
        return " ".join(words), []
    kind = rng.choice(list(_FORMATS_BY_KIND))
    position = rng.randint(0, len(words))
    template, context = map(rng.choice, _FORMATS_BY_KIND[kind])
    prefix, _, suffix = context.partition("{}")
    text_before = " ".join([*words[:position], prefix])
    value = _fill_template(template, rng)
    text = text_before + value + " ".join([suffix, *words[position:]])
    return text, [Span(kind, len(text_before), len(text_before) + len(value))]


def _fill_template(template: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))
