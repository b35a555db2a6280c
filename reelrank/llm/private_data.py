"""Replace personal data by keyed surrogates of the same type and format.

Found are e-mail addresses, phone numbers, IPv4 addresses, payment cards (by issuer
digit and check digit), US social security numbers, access keys, values given for
passwords and tokens, and names of people after an honorific or a known given name,
with initials and all family names.  Each part of a name found is also replaced where it
stands alone in the same text, before or after.  A capitalised word right after a family
name counts as one more, unless it is an ordinary word: a common first word of sentences,
or one that the text also writes in lower case.

A surrogate depends only on the secret key and the value, so a value gets the same
surrogate in every document.  Digits, letters and known given names go through keyed
permutations of all values of their form, which never meet and never leave a value as
it is.  Given names keep their gender and script.  Family names become syllables in
their script; all family names found in the corpus are checked, and the number of syllables
grows until no two share a surrogate and none is another's real name.

A null text stays null, and a text without personal data stays as it is.  Overlapping
finds count once, the earliest first.  Other columns are passed on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import read_documents, slices

KEY = b"set your own secret"  # a default for trials: whoever knows the key can turn surrogates back

# Common given names by script and gender: both what is looked for and what replaces it.
GIVEN = {
    ("latin", "f"): "Mary Anna Maria Emma Laura Julia Sarah Linda Susan Karen Lisa Nancy Sandra Sophie Claire Camille Elena Carmen Lucia Petra Monika Ursula Sabine Isabel".split(),
    ("latin", "m"): "James John Robert Michael William David Thomas Daniel Paul Mark Peter Stefan Hans Klaus Jürgen Pierre Jacques Louis Carlos Miguel Pedro Javier Antonio José".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия".split(),
    ("cyrillic", "m"): "Иван Александр Сергей Дмитрий Алексей Андрей Михаил Николай Владимир Павел".split(),
}
# Honorifics that a name follows.
HONORIFICS = "Mr Mrs Ms Miss Dr Prof Herr Frau Señor Señora Monsieur Madame Mme г-н г-жа".split()
_SYLLABLES = {
    "latin": [a + b for a in "bdfghklmnprstvwz" for b in "aeiou"],
    "cyrillic": [a + b for a in "бвгдзклмнпрстфх" for b in "аеиоу"],
}
_CYRILLIC = "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"
_KNOWN = {name: group for group, names in GIVEN.items() for name in names}
# Words that often begin a sentence: capitalised, but not one more family name.
ORDINARY = set(
    "The A An And But Or If In On At To Of For From By With As So It He She They We You I His Her Their Our My This That These Those There Then When Where Who What Why How "
    "Not No Yes Is Are Was Were Has Had Have After Before Der Die Das Ein Eine Und Aber Er Sie Es Wir Ihr Ich Im Am Auf Mit Von Zu Als Wenn Le La Les Un Une Et Mais Il Elle "
    "Ils Elles Nous Vous Je Dans En Au El Los Las Una Y Pero De Con Se Su И В На Но Он Она Они Мы Вы Я Это Не Что С По".split()
)
# Small words within names; they stay.
PARTICLES = "de del la las los da do dos das di du le van von der den ter zu y e".split()
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"
_TITLE = rf"(?:{'|'.join(HONORIFICS)})"
_GIVEN = rf"(?:{_CAPITAL}[^\W\d_]+-)?(?:{'|'.join(_KNOWN)})(?:-{_CAPITAL}[^\W\d_]+)?"
_BETWEEN = rf"(?:{_CAPITAL}\. *|(?:{_CAPITAL}|{_GIVEN}|{'|'.join(PARTICLES)}) +)*"
_FAMILY = rf"(?!{_TITLE}(?!\w))(?:{_CAPITAL}['’])?[^\W\d_a-zа-яß-ÿ][^\W\d_]+(?:-[^\W\d_]+)*"
NAME = re.compile(rf"(?<!\w)(?:(?:{_TITLE}\.? +){{1,4}}(?P<only>{_BETWEEN}{_FAMILY})|(?P<full>{_GIVEN} +{_BETWEEN}{_FAMILY}))(?!\w)")
MORE = re.compile(rf" +{_BETWEEN}(?P<family>(?={_CAPITAL}){_FAMILY})(?!\w)")
PART = re.compile(rf"(?<!\w)(?:{_CAPITAL}['’])?[^\W\d_]+(?!\w)")
OTHERS = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}(?!\w))"
    r"|(?P<key>(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w))"
    r"""|(?i:\b(?:password|passwd|secret|token|api[_ -]?key)["']?\s*[:=]\s*["']?)(?P<secret>[^\s"']{6,})"""
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-]))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))"
    r"|(?P<phone>(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\w))"
)


def passes_luhn(number: str) -> bool:
    """Whether a number's last digit is its check digit."""
    total = 0
    for i, d in enumerate(reversed([int(c) for c in number if c.isdigit()])):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def as_given(word: str) -> str | None:
    """The known given name that a word is, also in capitals."""
    return next((w for w in (word, word.capitalize() if word.isupper() else word) if w in _KNOWN), None)


class Surrogates:
    """Keyed replacements for found values."""

    def __init__(self, key: bytes, syllables: int = 3):
        self.key = key
        self.syllables = syllables

    def _number(self, *parts: object) -> int:
        return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), key=self.key, digest_size=16).digest(), "big")

    def _permute(self, x: int, size: int, label: str, back: bool = False) -> int:
        """A keyed permutation of 0..size-1 or its inverse: a Feistel network, repeated until it lands in the range."""
        half = max(1, (size.bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = x >> half, x & mask
            for r in (3, 2, 1, 0) if back else (0, 1, 2, 3):
                if back:
                    left, right = right ^ (self._number(label, size, r, left) & mask), left
                else:
                    left, right = right, left ^ (self._number(label, size, r, right) & mask)
            x = left << half | right
            if x < size:
                return x

    def move(self, x: int, size: int, label: str) -> int:
        """A permutation of 0..size-1 without a fixed point, for sizes above 1."""
        if size < 2:
            return x
        step = 1 + self._number(label, size) % (size - 1)
        return self._permute((self._permute(x, size, label) + step) % size, size, label, back=True)

    def rewrite(self, value: str, label: str, fixed: Callable[[int], bool] = lambda _: False) -> str:
        """Permute letters and digits within their own kinds; other characters, and places that ``fixed`` names, stay."""
        hexadecimal = bool(re.fullmatch(r"(?=.*\d)[0-9a-f]{8,}", value))
        slots, number, size = [], 0, 1
        for i, c in enumerate(value):
            leads = c in digits and (i == 0 or value[i - 1] not in digits)
            if leads and c == "0" and not hexadecimal:
                continue
            for alphabet in (digits + "abcdef",) if hexadecimal else (digits[1:] if leads else digits, ascii_lowercase, ascii_uppercase):
                if c in alphabet and not fixed(i):
                    slots.append((i, alphabet))
                    number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
                    break
        form = "".join("0" if c in digits else "a" if c in ascii_lowercase else "A" if c in ascii_uppercase else c for c in value)
        number, out = self.move(number, size, f"{label} {'' if hexadecimal else form}"), list(value)
        for i, alphabet in reversed(slots):
            number, at = divmod(number, len(alphabet))
            out[i] = alphabet[at]
        return "".join(out)

    def email(self, value: str) -> str:
        name, _, host = value.rpartition("@")
        *labels, top = host.split(".")
        return f"{self.rewrite(name, 'email')}@{'.'.join(self.rewrite(x, 'host') for x in labels)}.{top}"

    def access_key(self, value: str) -> str:
        return self.rewrite(value, "key", lambda i: i < 4)

    def card(self, value: str) -> str:
        last = max(i for i, c in enumerate(value) if c.isdigit())
        moved = self.rewrite(value, "card", lambda i: i in (0, last))
        return next(x for d in digits if passes_luhn(x := moved[:last] + d + moved[last + 1 :]))

    def ip(self, value: str) -> str:
        x = self.move(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, "ip")
        return ".".join(map(str, x.to_bytes(4, "big")))

    def phone(self, value: str) -> str:
        country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", value).end()
        return self.rewrite(value, "phone", lambda i: i < country)

    def family(self, name: str) -> str:
        """Syllables for a family name, in its script and in capitals if it is."""
        syllables = _SYLLABLES["cyrillic" if re.search("[А-я]", name) else "latin"]
        x, out = self._number("family", name.casefold()), ""
        for _ in range(self.syllables):
            x, at = divmod(x, len(syllables))
            out += syllables[at]
        return out.upper() if name.isupper() else out.capitalize()

    def initial(self, letter: str) -> str:
        letters = _CYRILLIC if re.match("[А-яЁё]", letter) else ascii_uppercase
        at = letters.find(letter)
        return letters[self.move(at, len(letters), "initial") if at >= 0 else self._number("initial", letter) % len(letters)]

    def name(self, value: str) -> str:
        """A surrogate for each part of a name, the same wherever the part stands."""

        def part(m: re.Match) -> str:
            word = m[0]
            if word in PARTICLES:
                return word
            if len(word) == 1:
                return self.initial(word)
            if (known := as_given(word)) is None:
                return self.family(word)
            pool = GIVEN[_KNOWN[known]]
            new = pool[self.move(pool.index(known), len(pool), "given")]
            return new.upper() if word.isupper() else new

        return PART.sub(part, value)

    def replace(self, kind: str, value: str) -> str:
        own = {"email": self.email, "key": self.access_key, "card": self.card, "ip": self.ip, "phone": self.phone, "name": self.name}
        return own[kind](value) if kind in own else self.rewrite(value, kind)


def find_names(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each name that follows an honorific or begins with a known given name."""
    at, written = 0, None
    while m := NAME.search(text, at):
        start, at = m.span(m.lastgroup)
        written = set(text.split()) if written is None else written
        while (more := MORE.match(text, at)) and not NAME.match(text, at + len(more[0]) - len(more[0].lstrip())):
            if more["family"] in ORDINARY or more["family"].lower() in written:
                break
            at = more.end()
        yield start, at


def name_parts(name: str) -> set[str]:
    """Given and family names in a name, without initials and small words."""
    return {w for w in PART.findall(name) if len(w) > 1 and w not in PARTICLES}


def find(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data in ``text``, in order and without overlaps."""
    found = []
    if "@" in text or re.search(r"\d|[:=]", text):
        for m in OTHERS.finditer(text):
            kind = m.lastgroup
            if kind != "card" or 13 <= sum(map(str.isdigit, m[0])) <= 19 and passes_luhn(m[0]):
                found.append((*m.span(kind), kind))
    found += [(*span, "name") for span in find_names(text)]
    out: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found):
        if end > start and (not out or start >= out[-1][1]):
            out.append((start, end, kind))
    parts = {w for start, end, kind in out if kind == "name" for w in name_parts(text[start:end])} - ORDINARY
    if parts:
        parts |= {w.upper() for w in parts}
        gaps = zip([0, *(end for _, end, _ in out)], [*(start for start, _, _ in out), len(text)])
        out += [(*m.span(), "name") for a, b in gaps for m in PART.finditer(text, a, b) if m[0] in parts]
    return sorted(out)


def family_names(docs: DataFrame, column: str = "text") -> DataFrame:
    """The distinct family names found in the corpus, in lower case."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            found = set()
            for text in filter(None, part.column(column).to_pylist()):
                found |= {w.casefold() for a, b, kind in find(text) if kind == "name" for w in name_parts(text[a:b]) if as_given(w) is None}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["name"])

    return docs.select(column).mapInArrow(names, "name string").distinct()


def choose_syllables(names: DataFrame, key: bytes, least: int = 3) -> int:
    """The smallest number of syllables that keeps all surrogates of ``names`` distinct and off the names themselves."""
    names = names.checkpoint()
    total = names.count()
    while total:
        makes = Surrogates(key, least)

        def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([makes.family(n).casefold() for n in batch.column("name").to_pylist()], pa.string())], ["name"])

        new = names.mapInArrow(replaced, "name string")
        if new.distinct().count() == total and not new.join(names, "name", "left_semi").limit(1).count():
            break
        least += 1
    return least


def replace_private_data(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``column``, and ``private_data``: the kinds found, in order."""
    makes = Surrogates(key, choose_syllables(family_names(docs, column), key))
    kept = [c for c in docs.columns if c not in (column, "private_data")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            texts, kinds = part.column(column).to_pylist(), []
            for row, text in enumerate(texts):
                found = find(text) if text else []
                kinds.append([kind for _, _, kind in found])
                if found:
                    pieces, at = [], 0
                    for start, end, kind in found:
                        pieces += [text[at:start], makes.replace(kind, text[start:end])]
                        at = end
                    texts[row] = "".join([*pieces, text[at:]])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(kinds, pa.list_(pa.string()))], [*kept, column, "private_data"]
            )

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), f"`{column}` string, private_data array<string>"])
    return docs.select(*kept, column).mapInArrow(run, schema)


def documents_with_surrogates(spark: SparkSession, sf_dir: str, key: bytes = KEY) -> DataFrame:
    """Every document with its personal data replaced, and the kinds that were found in it."""
    replaced = replace_private_data(read_documents(spark, sf_dir, "doc_id", "text"), key)
    return replaced.select("doc_id", F.size("private_data").alias("n_replaced"), "private_data", "text")
