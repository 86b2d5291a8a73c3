"""Synthetic annotated texts that train the default PII model on context cues and repeated mentions.

All names, numbers and secrets are randomly generated. Each entity appears once with a context cue and is repeated
without one, alongside similar values that never have a cue, so only the skip edges can distinguish them.
"""

import random
import string

Example = tuple[str, list[tuple[str, int, int]]]

# Context cues that can precede each kind of entity.
CONTEXT_PREFIXES = {
    "name": (
        "Mr ",
        "Dr. ",
        "Frau ",
        "Dear ",
        "Hello ",
        "Name: ",
        "my name is ",
        "author = ",
        "patient ",
        "Dear Ms. ",
    ),
    "secret": (
        "password: ",
        'token = "',
        "api_key=",
        "the password is ",
        '"secret": "',
    ),
    "account": (
        "account ",
        "IBAN: ",
        "SSN ",
        "passport number ",
        "account no. ",
        "account number is ",
    ),
    "telephone": ("phone: ", "call ", "mobile ", "phone number is ", "Fax: "),
}
# Placeholders: 9 = digit, A = uppercase letter, a = lowercase letter, x = hex digit.
VALUE_FORMATS = {
    "secret": (
        "x" * 31 + "a",
        "aaaaaa9",
        "Aaaa9aaA",
        "aaaaaaaaa",
        "99999999",
        "Aaaaaaaa",
        "a9xxxxx-9axx-9axxxxxxxxxx",
    ),
    "account": (
        "999999999",
        "999-99-9999",
        "AA99 9999 9999 9999",
        "AA" + "9" * 18,
        "A9999999",
    ),
    "telephone": (
        "999 999 9999",
        "999-999-9999",
        "9999999999",
        "9999 9999999",
        "999.999.9999",
    ),
}
# Cue words and capitalization in non-PII contexts. Placeholders become random words or initials in the case shown.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "the key {word}",
        "the key is {word}",
        "the key. {Word}",
        "Key {Word}",
        "a token {word}",
        "a secret. {Word}",
    ),
    *(
        "call {word}",
        "call {Word}",
        "by phone. {Word}",
        "account {word}",
        "the account is {word}",
        "account. {Word}",
    ),
    *(
        "Dear Sir",
        "Hello World",
        "dear {word}",
        "dear. {Word}",
        "name {word}",
        "name. {Word}",
        "the name is {word}",
    ),
    *(
        "The {word}",
        "{Word}: {Word}",
        "{word} is {Word}",
        "{WORD} {WORD}",
        "{word} 2019",
        "{Word} 12",
    ),
    *(
        "{Word:.1} {word}",
        "{Word:.1}. {Word}",
        "{Word:.1}. {Word:.1}. {Word}",
        "{Word} {Word} {Word} {Word} {Word}",
    ),
)


def generate_synthetic_examples(count: int = 300, seed: int = 0) -> list[Example]:
    """Generate texts annotated with (kind, start, end) spans."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    phrases = [(_generate_hard_negative(rng), "", None) for _ in range(4)]
    phrases.append(
        (
            (_generate_hard_negative(rng).split()[-1] + rng.choice([" ", ", ", ". "]))
            * rng.randrange(9),
            "",
            None,
        )
    )
    for kind in rng.choices(list(CONTEXT_PREFIXES), weights=[3, 1, 1, 1], k=2):
        value = _generate_value(rng, kind)
        distractor = _generate_value(rng, kind)
        if (
            kind == "name"
            and value.replace(" ", "", 1).isalpha()
            and " " in value
            and rng.random() < 0.4
        ):
            phrases.append(("", value.lower().replace(" ", ".") + "@example.org", kind))
        else:
            phrases.append((rng.choice(CONTEXT_PREFIXES[kind]), value, kind))
        for mention, label in [(value, kind)] * rng.randrange(4) + [
            (distractor, None)
        ] * rng.randrange(1, 4):
            neutral_prefix = rng.choice(["", "", "", "The ", _word(rng).title() + " "])
            phrases.append(
                (neutral_prefix, _generate_variant(rng, kind, mention), label)
            )
    rng.shuffle(phrases)
    text, spans = "", []
    for prefix, value, kind in phrases:
        text += _word(rng) + rng.choice([" ", ", ", ". ", ".\n"]) + prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value.partition("@")[0])))
        text += value + rng.choice([" ", " ", ", ", f". {_word(rng).title()} "])
    return text, spans


def _word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(3, 4))
    )


def _generate_hard_negative(rng: random.Random) -> str:
    parts = rng.choice(HARD_NEGATIVE_TEMPLATES).split(" ")
    return " ".join(
        part.format(word=(word := _word(rng)), Word=word.title(), WORD=word.upper())
        for part in parts
    )


def _generate_value(rng: random.Random, kind: str) -> str:
    if kind == "name":
        template = rng.choice(
            ["{}", "{} {}", "{} {}", "{} {}", "{} {} {}", "{} {}-{}", "{:.1}. {}"]
        )
        return template.format(*(_word(rng).title() for _ in range(3)))
    charsets = {
        "9": string.digits,
        "A": string.ascii_uppercase,
        "a": string.ascii_lowercase,
        "x": string.hexdigits[:16],
    }
    return "".join(
        rng.choice(charsets.get(char, char)) for char in rng.choice(VALUE_FORMATS[kind])
    )


def _generate_variant(rng: random.Random, kind: str, value: str) -> str:
    last_name = value.split()[-1]
    return (
        rng.choice(
            [value, value, last_name, last_name, last_name + "s", last_name.upper()]
        )
        if kind == "name"
        else value
    )
