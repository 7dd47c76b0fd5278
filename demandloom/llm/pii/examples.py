"""Synthetic training data for the default span model.

Real PII should not be retained for training, so the default model is trained on random values in
common formats, mixed with filler words and hard negatives (values that only resemble PII).
All values are synthetic.
"""

from __future__ import annotations

import random
import re
import string

from demandloom.llm.pii.crf import Example
from demandloom.llm.pii.patterns import luhn_remainder

# Template syntax: # is a digit, ^ an uppercase letter, ~ a hex digit, * a letter or digit, ? an
# uppercase letter or digit, and <...> a named placeholder. {a-b} repeats the preceding symbol
# a to b times.
PII_FORMATS = {
    "email": (
        "<word>@<word>.<tld>|<word>.<word>@<word>.<tld>|<word>.#{1-3}@<word>#.<word>.<tld>|"
        "<word>#{1-4}@<word>-<word>.<tld>|<word>_<word>+<word>@<word>.<word>.<tld>|"
        "<word> at <word> dot <tld>|<word>.<word> at <word> dot <tld>|<word> @ <word>.<tld>|"
        "<word> [at] <word> [dot] <tld>|<word>(at)<word>(dot)<tld>|<word>[at]<word>[dot]<tld>|"
        "<word> AT <word> DOT <tld>|<word>.<word> AT <word> DOT <tld>"
    ),
    "ip": (
        "<octet>.<octet>.<octet>.<octet>|<octet>[.]<octet>[.]<octet>[.]<octet>|"
        "2###:~{3-4}:~{1-4}:~{4-4}:~{2-4}:~{4-4}:~{3-4}:~{4-4}|2###:~{3-4}::~{1-4}|"
        "fe80::~{4-4}:~{4-4}:~{4-4}:~{4-4}"
    ),
    "card": "<card>",
    "phone": (
        "+# (###) ###-####|+#{1-2} ### ### ####|+## #{2-4} #{6-8}|+#{10-13}|+#-###-###-####|"
        "+## # ## ## ## ##|(###) ###-####|###-###-####|###.###.####|1-###-###-####|"
        "0# ## ## ## ##|0#{2-4} #{6-8}|0## #### ####|(0#{2-3}) #{6-8}|0#{2-4}/#{6-8}"
    ),
    "ssn": "###-##-####",
    "iban": "^^## #### #### #### #### #{2-4}|^^## ^^^^ #### #### #### ##|^^#{18-22}",
    "secret": "AKIA?{16-16}|AKIA^{16-16}|ghp_*{36-36}|sk-*{24-48}|xoxb-#{11-12}-*{24-24}",
    "address": "#{1-4} <Word> <street>|#{1-4} <Word> <Word> <street>",
}
# Values that count as PII only after a context cue. Maps each kind to (cues, value formats).
CUED_FORMATS = {
    "secret": (
        (
            "password=",
            "password: ",
            "Password: ",
            "passwd = ",
            'token = "',
            "token=",
            "secret: '",
        ),
        "~{12-40}|#~{15-39}|*{8-40}|<Word>#{2-4}",
    ),
    "name": (
        (
            "Mr. ",
            "Mrs. ",
            "Ms ",
            "Mr ",
            "Mrs ",
            "Dr. ",
            "Prof. ",
            "Mme ",
            "Frau ",
            "Sra. ",
        )
        + ("Herr ", "Sr. ", "my name is ", "Name: "),
        "<Word>|<Word> <Word>|<Word> <Word>|<Word> <Word>-<Word>|<Word> ^. <Word>",
    ),
}
NON_PII_FORMATS = (
    "19##|20##|#{1-9}|#{1-3}|#.#|#{1-3}.#{1-4}|#{1-3},###|#,###,###|$#{1-4}.##|#{1-2}%|##:##|"
    "##:##:##|20##-0#-##|##/##/20##|##.##.20##|19##-20##|v#.#{1-2}.#|version #.#|Version #.#.#|"
    "version #|^^ ^^-^^ #.#|ISBN 978-#-###-#####-#|pp. ##-###|(#{1-4})|[#{1-2}]|^{1-3}#{1-4}|"
    "#{1-2}th|<word>#{1-2}|#{1-3} <Word>|#{1-2} <Word> 20##|#{1-3} <Word> <Word>|## ## ##|"
    "### ### ###|#{3-4}x#{3-4}|commit ~{40-40}|sha256 ~{64-64}|0x~{4-8}|@<word>|the dot <word>|"
    "the name of <Word>|name <word>|a token of|the secret <word>|password <word>|token <word>|"
    "<not_card>|<not_card>|#{3-3}9.<octet>.<octet>.<octet>|<octet>.3##.<octet>.9##|+#{1-3}|"
    "<word>=#{1-3}|#{2-3} ms|<word> @ #{1-2}|#{1-3} + #{1-3} - #{1-3}|#{1-3} / #{1-2} = #.#|"
    "x = #{1-4} + #{1-4}|#{2-4} - #{2-4}|<common> <word> dot <common>|at the dot|^{4-24}"
)
PII_KINDS = (*PII_FORMATS, "name")

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_uppercase + string.digits,
}
_COMMON_WORDS = (
    "the of and to a in is at on for with from by or it de la der und el".split()
)
_PLACEHOLDER_RE = re.compile(r"<(\w+)>|([#^~*?])(?:\{(\d+)-(\d+)\})?")


def generate_examples(n_examples: int, seed: int) -> list[Example]:
    """Generate ``n_examples`` short texts with labelled spans, deterministically for a seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(n_examples)]


def _generate_example(rng: random.Random) -> Example:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice((1, 1, 1, 2))):
        random_value, cue = rng.random(), ""
        if random_value < 0.4:
            kind, formats = None, NON_PII_FORMATS
        elif random_value < 0.55:
            kind, (cues, formats) = rng.choice(list(CUED_FORMATS.items()))
            cue = rng.choice(cues)
        else:
            kind = rng.choice([*PII_FORMATS, "phone", "phone", "email"])
            formats = PII_FORMATS[kind]
        value = _fill_template(rng.choice(formats.split("|")), rng)
        prefix, suffix = rng.choice(
            [("", "")] * 12 + [("(", ")"), ('"', '"'), ("<", ">")]
        )
        if cue:
            prefix = cue
            suffix = cue[-1] if cue[-1] in "\"'" else ""
        text += prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + suffix + rng.choice((" ", " ", " ", ". ", ", "))
        text += _generate_filler(rng, plain=kind == "name")
    return text.rstrip(), spans


def _generate_filler(rng: random.Random, plain: bool = False) -> str:
    templates = ["<word> ", "<common> "] + (
        [] if plain else ["<Word> ", "<word>. ", "<word>, "]
    )
    templates = templates * 3 + ([] if plain else ["<sign> "])
    return _fill_template("".join(rng.choices(templates, k=rng.randint(plain, 3))), rng)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        placeholder, symbol, min_count, max_count = match.groups()
        if symbol:
            count = rng.randint(int(min_count), int(max_count)) if min_count else 1
            return "".join(rng.choices(_ALPHABETS[symbol], k=count))
        match placeholder:
            case "word" | "Word":
                word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
                return word if placeholder == "word" else word.capitalize()
            case "common":
                return rng.choice(_COMMON_WORDS)
            case "sign":
                return rng.choice(string.punctuation)
            case "tld":
                return rng.choice(("com", "com", "org", "net", "edu", "de", "fr", "io"))
            case "street":
                return rng.choice(
                    ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard")
                )
            case "octet":
                return str(rng.randrange(256))
        return _generate_card_number(rng, valid=placeholder == "card")

    return _PLACEHOLDER_RE.sub(expand_placeholder, template)


def _generate_card_number(rng: random.Random, valid: bool) -> str:
    payload = _fill_template("#{15-15}", rng)
    digits = payload + str(
        (-luhn_remainder(payload + "0") + (0 if valid else rng.randint(1, 9))) % 10
    )
    return rng.choice(("", "", " ", "-", ".")).join(
        digits[i : i + 4] for i in range(0, 16, 4)
    )
