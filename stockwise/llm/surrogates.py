"""Replace personal data in documents by keyed surrogates.

Each detected entity is replaced by one of the same type and format: digits by
digits, letters by letters of the same case and script, octets by octets.  In
names, vowels stay vowels and the ending stays, and with it the gender that it
marks.  The surrogate comes from a keyed permutation of all values of that
format which leaves none in place.  So equal entities get equal surrogates in
every document, different ones never collide, and no table of them is needed.
"""

from __future__ import annotations

import functools
import re
import secrets
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.sources.tables import read_table

#: Spark setting that holds the secret key.  With one key, runs give the same surrogates.
KEY_SETTING = "spark.stockwise.surrogates.key"

#: Titles that precede a name, in the languages of the documents.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Don|Doña|Господин|Госпожа|Κύριος|Κυρία"

#: Entities by type; where several match at one place, the first counts.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "key": r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|gho|xox[a-z])[-_][0-9A-Za-z-]{16,})(?![0-9A-Za-z])",
    "hex": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{4}| (?=[A-Z]{0,3}[0-9])[0-9A-Z]{4}| [A-Z]{4}(?= ?[0-9A-Z]*[0-9])){2,7}(?:[0-9A-Z]{1,3}| (?=[A-Z]{0,2}[0-9])[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "phone": r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})(?![0-9])",
    "number": r"(?<![\w-])(?:[0-9](?:[ -]?[0-9]){12,18}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
NAME = re.compile(rf"(?:{TITLES})\b\.?((?: [^\W\d_]{{2,}}(?:-[^\W\d_]{{2,}})*){{1,3}})")

#: Every entity has one of these; the rest of a text is not searched.
SIGN = re.compile("[0-9@]|AKIA|(?:sk|pk|ghp|gho|xox)[-_a-z]")
#: A stretch to search runs over parts with digits and over bank codes of four capitals.
STRETCH = re.compile(r"\S*(?: (?:\S*[0-9]\S*|[A-Z]{4}(?= )))*")

#: The start or end of an entity that tells its type and stays.
KEPT = {"email": re.compile(r"\.[\w-]+$"), "phone": re.compile(r"^\+[0-9]{1,3}(?![0-9])"), "key": re.compile(r"^(?:AKIA|[a-z]+[-_])"), "iban": re.compile(r"^[A-Z]{2}")}

#: Letters that may stand for one another in names, by script, case and sound.
NAME_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèùâêîôûäöü", "аеёиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
NAME_CLASSES = {c: letters for group in NAME_LETTERS for letters in (group, group.upper()) for c in letters}
PLAIN_LETTERS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
PLAIN_CLASSES = {c: letters for letters in PLAIN_LETTERS for c in letters}
HEX_CLASSES = [{c: letters for c in letters} for letters in ("0123456789abcdef", "0123456789ABCDEF")]


class Permutation:
    """A keyed permutation of range(size) without a fixed point, for size > 1.

    A Feistel network over the next even number of bits, walked until it lands
    in the range, orders all values; each maps to the one a keyed distance on.
    """

    ROUNDS = 8

    def __init__(self, size: int, key: bytes, domain: str):
        self.size = size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)
        self.seed = blake2b(domain.encode(), key=key, digest_size=32).digest()
        self.distance = 1 + int.from_bytes(self.seed) % (size - 1)

    def _mix(self, half: int, turn: int) -> int:
        n_bytes = (self.half + 7) // 8
        out, block = b"", 0
        while len(out) < n_bytes:
            out += blake2b(half.to_bytes(n_bytes) + bytes([turn]) + block.to_bytes(4), key=self.seed).digest()
            block += 1
        return int.from_bytes(out[:n_bytes]) & ((1 << self.half) - 1)

    def _walk(self, value: int, turns: range) -> int:
        while True:
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            for turn in turns:
                left, right = right, left ^ self._mix(right, turn)
            value = right << self.half | left  # swapped, so that the turns in reverse undo it
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        place = self._walk(value, range(self.ROUNDS))
        return self._walk((place + self.distance) % self.size, range(self.ROUNDS - 1, -1, -1))


def _classes(kind: str, entity: str) -> dict[str, str]:
    if kind == "hex":
        return HEX_CLASSES[entity.upper() == entity]
    return NAME_CLASSES if kind == "name" else PLAIN_CLASSES


@functools.lru_cache(maxsize=50_000)
def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The surrogate of one entity."""
    if kind == "ip":
        octets = [int(x) for x in entity.split(".")]
        value = Permutation(256**4, key, kind)(int.from_bytes(bytes(octets)))
        return ".".join(map(str, value.to_bytes(4)))
    classes = _classes(kind, entity)
    kept = KEPT[kind].search(entity) if kind in KEPT else None
    ending = len(entity) - 2 if kind == "name" and len(entity) > 4 else len(entity)
    free = [i for i, c in enumerate(entity) if c in classes and i < ending and not (kept and kept.start() <= i < kept.end())]
    size = value = 0
    for i in free:
        letters = classes[entity[i]]
        size, value = (size or 1) * len(letters), value * len(letters) + letters.index(entity[i])
    if size < 2:
        return entity
    shape = "".join(classes[c][0] if i in set(free) else c for i, c in enumerate(entity)) if len(free) < 200 else str(len(entity))
    if kind == "iban":
        shape = shape.replace(" ", "")  # the same account with or without blanks
    value = Permutation(size, key, f"{kind} {shape}")(value)
    out = list(entity)
    for i in reversed(free):
        value, at = divmod(value, len(classes[entity[i]]))
        out[i] = classes[entity[i]][at]
    return "".join(out)


def mask_text(text: str | None, key: bytes) -> tuple[str | None, int]:
    """A text with surrogates for its entities, and how many it had.

    A name counts where a title precedes it; its words are then replaced
    wherever they stand in the text.
    """
    if not text:
        return text, 0
    found = 0

    def replace(match: re.Match) -> str:
        nonlocal found
        found += 1
        return surrogate(match.lastgroup or "name", match[0], key)

    names = {w for m in NAME.finditer(text) if not text[m.start() - 1 : m.start()].isalnum() for w in re.split("[ -]", m[1]) if len(w) > 1 and w[0].isupper()}
    parts, end = [], 0
    while sign := SIGN.search(text, end):
        start = max(end, text.rfind(" ", end, sign.start()) + 1, text.rfind("\n", end, sign.start()) + 1)
        parts.append(text[end:start])
        end = STRETCH.match(text, start).end()
        parts.append(ENTITY.sub(replace, text[start:end]))
    text = "".join(parts) + text[end:]
    if names:
        text = re.sub(r"[^\W\d_]+", lambda m: replace(m) if m[0] in names else m[0], text)
    return text, found


def secret_key(spark: SparkSession) -> str:
    """The key in the setting ``KEY_SETTING``, or a random one for this run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def mask_documents(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates for the personal data in ``text``, and n_entities.

    All rows and other columns stay (one that is called n_entities is
    replaced).  A null or empty text stays as it is.  Whoever has the key can
    tell which surrogate an entity gets, so keep it apart from the result.
    """
    secret = blake2b(key.encode()).digest()  # a key of any length

    @F.pandas_udf("masked string, n_entities int")
    def mask(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([mask_text(t, secret) for t in texts], columns=["masked", "n_entities"])

    masked = documents.withColumn("n_entities", mask("text"))
    return masked.withColumns({"text": F.col("n_entities.masked"), "n_entities": F.col("n_entities.n_entities")})


def mask_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced."""
    return mask_documents(read_table(spark, root, "documents").select("doc_id", "text"), secret_key(spark))
