"""Made-up lines with personal data and with numbers that are none.

No labelled personal data is at hand, so the judge of candidates learns from
these.  Every name, address and number is drawn at random.
"""

from __future__ import annotations

from random import Random

#: Forms of phone numbers; # stands for a digit.  The last ones are too plain to
#: be told from other numbers without a word before them.
PHONES = ("+# (###) ###-####", "+## ## ### ####", "+##-###-###-####", "+## ### #######", "(###) ###-####", "###-###-####", "###.###.####", "00## ## #### ####")
PLAIN_PHONES = ("##########", "### ### ####", "0### ######", "0## ########")
CARDS = ("#### #### #### ####", "####-####-####-####", "################", "#### ###### #####", "###############")
#: Forms of other numbers; Y stands for the first digits of a year.
OTHERS = (
    "Y##-0#-1#", "1#.0#.Y##", "0#/2#/Y##", "Y##-0#-1# 1#:3#", "Y##-Y##", "#.#####", "#.#.#", "####.## ###.##", "#,###.##", "##.#### ##.####",
    "########", "##########", "############", "################", "978-#-##-######-#", "## ## ## ## ##", "### ## ### ##", "###/##", "1#####.####", "#-###-#####-#",
    "#### #### ####", "##% ##%", "###### ######",
)  # fmt: off
CUES = {
    "phone": ("phone", "Tel.", "call", "mobile:", "fax", "Telefon", "teléfono", "téléphone"),
    "card": ("card", "Visa", "credit card:", "Karte", "tarjeta", "carte"),
    "ip": ("IP", "server", "host", "client"),
    "email": ("e-mail:", "email", "contact", "Kontakt", "correo", "write to"),
}
OTHER_CUES = ("order", "invoice", "version", "ISBN", "id", "no", "number", "page", "code", "Rechnung", "factura", "token =")


def _digits(random: Random, form: str) -> str:
    text = "".join(random.choice("0123456789") if c == "#" else c for c in form)
    return text.replace("Y", random.choice(["19", "20"]))


def _word(random: Random) -> str:
    return "".join(random.choices("abcdefghilmnoprstuvé", k=random.randrange(2, 9)))


def _card(random: Random) -> str:
    """A number whose last digit makes the checksum right."""
    text = random.choice("3456") + _digits(random, random.choice(CARDS))[1:]
    digits = [int(c) for c in text[:-1] if c.isdigit()]
    total = sum(digits[-2::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-1::-2])
    return text[:-1] + str(-total % 10)


def _email(random: Random) -> str:
    at, dot = [("@", "."), (" (at) ", "."), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" at ", " dot "), (" @ ", ".")][random.randrange(6)]
    local = _word(random).replace("é", "e") + random.choice(["", ".", "_"]) + _digits(random, "##")
    return f"{local}{at}{_word(random).replace('é', 'e')}{dot}{random.choice(['com', 'org', 'net', 'de', 'fr', 'example'])}"


def _item(random: Random) -> tuple[str | None, str, str]:
    """Kind (None for another number), words before, and the text itself."""
    kind = random.choice(["email", "ip", "card", "phone", "other", "other", "other"])
    cue = random.choice(CUES[kind] if kind in CUES else OTHER_CUES) + " " if random.random() < 0.4 else ""
    if kind == "email":
        return kind, cue, _email(random)
    if kind == "ip":
        return kind, cue, ".".join(str(random.randrange(1, 256)) for _ in range(4))
    if kind == "card":
        return kind, cue, _card(random)
    if kind == "phone":
        return kind, cue, _digits(random, random.choice(PHONES + PLAIN_PHONES if cue else PHONES))
    if random.random() < 0.1:
        return None, cue, f"{_word(random)} @ {_digits(random, '#')} {_word(random)}. {_word(random)}"
    return None, cue, _digits(random, random.choice(OTHERS))


def compose(random: Random) -> tuple[str, list[tuple[str, int, int]]]:
    """A line, and the kind, start and end of the personal data in it."""
    text, spans = "", []
    for _ in range(random.randrange(1, 4)):
        text += "".join(_word(random) + " " for _ in range(random.randrange(0, 5)))
        # Two items side by side look like one number.
        for _ in range(1 + (random.random() < 0.4)):
            kind, cue, item = _item(random)
            text += cue
            if kind:
                spans.append((kind, len(text), len(text) + len(item)))
            text += item + random.choice([" ", " ", ", ", ". "])
    return text + _word(random), spans
