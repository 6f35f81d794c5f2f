"""Synthetic labelled examples for training the tagger when no annotated PII is available.

Every value is generated from a template. The examples also contain non-PII numbers and capitalised
phrases as negatives, so that the tagger learns to avoid false positives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from shopquay.llm.pii_features import LEXICON
from shopquay.llm.pii_patterns import Span

# Placeholders: # is a digit, ^ an uppercase letter, ? a letter, ~ a hex digit, * a letter or digit.
# {name} is a word from that lexicon class and {word} is any word, capitalised if the placeholder is.
_DATE_TEMPLATES = (
    "##/##/19##",
    "19##-##-##",
    "##.##.19##",
    "## {Month} 19##",
    "{Month} #, 19##",
)
_KEY_TEMPLATES = ("~" * 32, "~" * 40, "~" * 64, "*" * 24, "*" * 40)
_FULL_NAME_TEMPLATES = ("{Word} {Word}", "{Word} ^. {Word}")

# Kinds identifiable by format alone, with the optional cues that precede them.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        ("email", "mail to"),
        (
            "{word}@{word}.{word}",
            "{word}.##@{word}#.{word}.{word}",
            "{word}.{word}@{word}.{word}",
        )
        + ("{word} [at] {word} [dot] {word}", "{word}.{word}(at){word}.{word}"),
    ),
    "ip": (
        ("host", "from"),
        (
            "1##.##.#.1##",
            "##.1##.1##.##",
            ":".join(["2~~~", *["~~~~"] * 7]),
            "2~~~:~~~::~~#~:~#",
        ),
    ),
    "card": (
        ("{card}", "{Card} number:"),
        (
            "#" * 16,
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
    ),
    "phone": (
        ("{phone}", "{Phone}:"),
        (
            "+# (###) ###-####",
            "+# (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        )
        + ("+## ## #### ####", "+## # ## ## ## ##", "+###########", "+#-###-###-####"),
    ),
    "name": (
        ("{Naming}", "{Title}."),
        ("{Given} {Word}", "{Given} ^. {Word}", "{Given} {Given}"),
    ),
    "address": (
        ("lives at", "Address:"),
        ("## {Word} {Street}", "### {Word} {Street}", "#### {Word} {Word} {Street}")
        + ("## rue {Word}", "{Word}straße ##", "Calle {Word} ##"),
    ),
    "id_number": (("{identity}", "SSN:"), ("###-##-####",)),
    "account": (
        ("IBAN", "{account}:"),
        ("^^" + "#" * 20, "^^## #### #### #### #### ##", "^^## ^^^^ #### #### #### ##"),
    ),
}
# Kinds whose formats count as PII only after a cue.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": (
        ("{phone}", "{Phone}:", "call me on"),
        ("0### #######", "###-####", "#" * 10),
    ),
    "name": (("{Naming}", "{Naming}:", "my name is", "{Title}."), _FULL_NAME_TEMPLATES),
    "birth_date": (("{birth}", "born on", "date of birth:", "DOB:"), _DATE_TEMPLATES),
    "id_number": (
        ("{identity} number", "{Identity}:"),
        ("^########", "#" * 9, "^^#######"),
    ),
    "account": (("{account} number", "{Account}:"), ("#" * 8, "#" * 10, "#" * 12)),
    "secret": (
        (
            '{secret} = "',
            '{secret} = "',
            "{Secret}:",
            "api_key=",
            "{secret} is",
            '"{secret}": "',
        ),
        (*_KEY_TEMPLATES, "{word}##", "{Word}#*#***", "sk_{word}_" + "*" * 24)
        + ("?" * 12, "?" * 24, "?" * 40, "sk_{word}_" + "?" * 24),
    ),
}
_SURNAME_TEMPLATES = (("{Title}.", "Mr.", "Dr."), ("{Word}",))
# Plain words count as secrets only in an assignment.
_PASSPHRASE_TEMPLATES = (
    ('{secret} = "', '{secret}="', '"{secret}": "', "{secret}="),
    ("{word}", "{word}{word}", "{Word}{Word}", "{word}-{word}-{word}", "^" * 20),
)
_NON_PII_TEMPLATES = (
    *_DATE_TEMPLATES,
    *_KEY_TEMPLATES,
    *(
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "the ^^^ {Word} {Word} {Word},",
    ),
    *(
        "{Word}. {Word} {Word}",
        "{Given}. {Word} #",
        "{Given} {word} ##",
        "{Word}, {Word} #.#.",
    ),
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#" * 7,
        "#" * 9,
        "#" * 10,
        "#" * 13,
        "## ## ## ##",
    ),
    *(
        "#.#",
        "#.##.#",
        "$#,###.##",
        "##%",
        "##:##",
        "##:##:##",
        "19##-20##",
        "^^ ^^-^^ #.#.",
    ),
    *(
        "{harmless} #.",
        "{harmless} ########",
        "{Harmless}: ^^#######",
        "ISBN 978-#-###-#####-#",
    ),
    *(
        "commit " + "~" * 40,
        "@{word}",
        "{word}#",
        "^#",
        "(19##)",
        "+##",
        "{secret} {word} ##",
    ),
    *(
        "{secret} {word} {word}",
        "{secret} is {word} {word}",
        "{secret}, {word}",
        "?" * 24,
    ),
)
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "?": ascii_letters,
    "~": digits + "abcdef",
    "*": ascii_letters + digits,
}
_PUNCTUATION = (
    ", ",
    ". ",
    ".\n",
    "\n",
    "!! ",
    " | ",
    "; ",
    ") ",
    "### ",
    "%% ",
    "$ ",
    "* ",
    "& ",
)
_SEPARATORS = (" ",) * 12 + _PUNCTUATION


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` texts with their PII spans, deterministically for a given ``seed``."""
    rng = Random(seed)
    specs = [
        (kind, True, *templates) for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
    ]
    context_dependent = (
        *_CONTEXT_DEPENDENT_TEMPLATES.items(),
        ("name", _SURNAME_TEMPLATES),
        ("secret", _PASSPHRASE_TEMPLATES),
    )
    specs += [(kind, False, *templates) for kind, templates in context_dependent]
    weights = [len(value_templates) + 2 for *_rest, value_templates in specs]
    for _ in range(count):
        text, spans = _prose(rng), []
        for _ in range(rng.choice((1, 1, 2))):
            if rng.random() < 0.4:
                non_pii = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
                text += (
                    non_pii
                    if rng.random() < 0.9
                    else f"{_random_word('Word', rng)} " * 4 + "a"
                )
            else:
                kind, is_unambiguous, cue_templates, value_templates = rng.choices(
                    specs, weights
                )[0]
                omit_cue = is_unambiguous and rng.random() < 0.75
                cue = "" if omit_cue else _fill_template(rng.choice(cue_templates), rng)
                text += cue + " " * (cue[-1:] not in ("", '"', "="))
                value = _fill_template(rng.choice(value_templates), rng)
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value + '"' * cue.endswith('"')
            text += rng.choice(_SEPARATORS) + _prose(rng)
        yield text, spans


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return (
            _random_word(match[1], rng)
            if match[1]
            else rng.choice(_ALPHABETS[match[0]])
        )

    return re.sub(r"\{(\w+)\}|[#^?~*]", fill_placeholder, template)


def _random_word(word_class: str, rng: Random) -> str:
    fallback_word = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
    word = rng.choice(LEXICON.get(word_class.lower(), fallback_word).split())
    return word.capitalize() if word_class[0].isupper() else word


def _prose(rng: Random) -> str:
    word_count = rng.randint(0, 3)
    case_fns = rng.choices(
        (str.lower, str.capitalize, str.upper), (10, 2, 1), k=word_count
    )
    return "".join(
        case_fn(_random_word("word", rng)) + rng.choice(_SEPARATORS)
        for case_fn in case_fns
    )
