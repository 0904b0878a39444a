"""Synthetic labelled sentences for training the default PII model.

All names, numbers and addresses are random letters and digits. The model uses only token shapes and
cue words, so no real PII is needed. Train on your own annotated text if you have it.
"""

import random
import re
import string

from shelfline.llm.pii_patterns import Span, extract_digits, luhn_checksum
from shelfline.llm.pii_segments import CUE_WORDS

# Template syntax: # is a digit, ^ an upper-case letter, ~ a word, * a capitalised word, and {cue} a
# cue word. A trailing ✓ is a valid Luhn check digit, and ✗ an invalid one.
_EMAIL_USER_TEMPLATES = "~ * ~# ~.~ *.* ^.* ~.# ~.## *.## ~_~## ~-~ ~+~ ^^^^.##".split()
_EMAIL_HOST_TEMPLATES = (
    "~.{domain} ~.~ ~#.~.{domain} ~-~.~ ~.~.~ ^^^^#.^^^^^^.^^^".split()
)
# Maps each entity kind to (prefix templates, entity templates).
_ENTITY_TEMPLATES = {
    "name": (
        "{Title} |{Title}. |{title} |Dear {Title}. |{Title} {Title}. |{Title}. {Title}. "
        "|{Naming} |{naming} |{Naming}: |my name is |{Naming}:\n|{Title}.\n|{person} {Title}. ",
        "*|* *|* *|* ^. *|* *-*|* * *",
    ),
    "mailbox": (
        "||~: |at |<",
        "|".join(
            f"{user}@{host}"
            for user in _EMAIL_USER_TEMPLATES
            for host in _EMAIL_HOST_TEMPLATES
        ),
    ),
    "spelled_mailbox": (
        "||~: ",
        "~ at ~ dot {domain}|~.~ [at] ~ [dot] {domain}|~(at)~.{domain}|~ (at) ~ (dot) ~",
    ),
    "telephone": (
        "|{calling} |{Calling}: |{Calling}. |call me at ",
        "(###) ###-####|###-###-####|###.###.####|#-###-###-####|## ## ## ## ##|+# (###) ###-####"
        "|+## ## #### ####",
    ),
    "birth_date": (
        "{birth} |{birth} ~ |{Birth}: |date of birth: |DOB ",
        "####-##-##|##/##/####|#/#/####|##.##.####|## {Month} ####|# {Month} ####|{Month} ##, ####",
    ),
    "national_id": (
        "SSN |SSN: |{identity} |{Identity}: |{identity} ~ ",
        "###-##-####|#########|^########|########^",
    ),
    "bank_account": (
        "|IBAN |IBAN: |{banking} ",
        "^^## #### #### #### #### ##|^^## ^^^^ #### #### #### ##|^^## #### #### #### #### ####",
    ),
    "payment_card": (
        "|||~: |### |###.##.#.### |#### |###############✗ ",
        "###############✓|###############✓|#### #### #### ###✓|####-####-####-###✓"
        "|#### ###### ####✓",
    ),
    "address": (
        "||at |~: ",
        "## * {Street}|### * * {Street}|#### * {Street}|# * {Street}|*straße ##|## rue *"
        "|Calle * ##|### * {Street}, *, ^^ #####",
    ),
}
# Negative examples: numbers and capitalised tokens that are not PII.
_NON_PII_TEMPLATES = (
    "#|##|###|####|#.#|#.#.##|Version #.#|^^ ^^-^^ #.#|##%|$###.##|#,###,###|##:##|####-####|#/#"
    "|####-##-##|##/##/####|##.##.####|## {Month} ####|{Month} ##, ####|ISBN ###-#-##-######-#"
    "|###############✗|###############✗|###############✗|#### #### #### ###✗|####-####-####-###✗"
    "|#########|^########|###.###.##.###"
    '|##.#.###.##|###.###.###.###|~ = "##~#~###~#"|^^^^^ = "##^#^^###^#^^##"|* ##|## * *|* * #'
    "|@~|(####)|[##]|# ~ ## ~|### ### ##|{title} ~ ##|## ~ {street}|## {street} ~|##. {Street} ~"
)
# Capitalised phrases without a cue, as (prefix, phrase, suffix) templates. Only the surrounding
# context distinguishes a name from a place or a heading.
_FULL_NAME_TEMPLATES = "* *|* *|* *|* ^. *|* *-*|* * *"
_CONTEXTUAL_NAME_TEMPLATES = (
    (
        "{Person} |{person} |{Person}: |{Person},\n|{speech} ",
        _FULL_NAME_TEMPLATES,
        "|| at",
    ),
    ("", _FULL_NAME_TEMPLATES, " {speech}"),
)
_NON_PII_PHRASE_TEMPLATES = (
    "* *|* *|~ * *|* * *|^^^ *|^^^ * * *|* * * * * * * *|{Person} *|{person} ~ * *|{speech} ~ * *"
    "|* {speech}|~ {speech}"
)
_SEPARATORS = (" ",) * 12 + (", ", ". ", ".\n", " | ", "!! ", "%% ", "; ")


def generate_synthetic_examples(
    count: int = 4_000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (text, spans) examples with random words around entities and non-PII look-alikes."""
    rng = random.Random(seed)
    examples = [_generate_example(rng) for _ in range(count)]
    return [_maybe_append_capitalized_phrase(*example, rng) for example in examples]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 2)):
        if rng.random() < 0.45:
            text += _render_template(_NON_PII_TEMPLATES, rng)
        else:
            kind = rng.choice(list(_ENTITY_TEMPLATES))
            prefix, entity = (
                _render_template(templates, rng)
                for templates in _ENTITY_TEMPLATES[kind]
            )
            text += prefix + entity
            spans.append(Span(kind, len(text) - len(entity), len(text)))
        text += rng.choice(_SEPARATORS) + _generate_filler(rng)
    return text.rstrip(" "), spans


def _maybe_append_capitalized_phrase(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[str, list[Span]]:
    """Randomly extend an example with a sentence containing a capitalised phrase with no cue."""
    if rng.random() < 0.6:
        return text, spans
    text += ".\n" + _generate_filler(rng)
    if rng.random() < 0.6:
        text += _render_template(_NON_PII_PHRASE_TEMPLATES, rng)
    else:
        prefix, name, suffix = (
            _render_template(templates, rng)
            for templates in rng.choice(_CONTEXTUAL_NAME_TEMPLATES)
        )
        start = len(text) + len(prefix)
        text = text + prefix + name + suffix
        spans = [*spans, Span("name", start, start + len(name))]
    return (text + rng.choice(_SEPARATORS) + _generate_filler(rng)).rstrip(" "), spans


def _generate_filler(rng: random.Random) -> str:
    word_templates = ("~|~|~|~|~|~|at|st", *["~|~|~|~|*|^^^"] * 3)[: rng.randint(0, 4)]
    return "".join(
        _render_template(templates, rng) + rng.choice(_SEPARATORS)
        for templates in word_templates
    )


def _render_template(templates: str, rng: random.Random) -> str:
    """Pick one of the pipe-delimited templates at random and fill in its placeholders."""

    def fill_placeholder(match: re.Match) -> str:
        if match[0] in "#^":
            return rng.choice(
                string.digits if match[0] == "#" else string.ascii_uppercase
            )
        if cue := match[1]:
            word = rng.choice(CUE_WORDS[cue.lower()].split())
        else:
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        return word.capitalize() if match[0] == "*" or (cue or "").istitle() else word

    text = re.sub(
        r"[#^~*]|\{(\w+)\}", fill_placeholder, rng.choice(templates.split("|"))
    )
    check_digit = -luhn_checksum(extract_digits(text) + "0") % 10
    return text.replace("✓", str(check_digit)).replace(
        "✗", str((check_digit + rng.randint(1, 9)) % 10)
    )
