"""Replace personal data by made-up data of the same kind.

Every distinct entity of the corpus gets one surrogate, drawn from a keyed hash,
so all its mentions stay recognisable as the same one.  Surrogates keep the
format: letters stay letters of the same script and case, digits stay digits,
numbers with check digits keep them right, given names keep their gender.  Draws that
meet another surrogate or a real entity are repeated until all are distinct.
"""

import hashlib
import hmac
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.names import GIVEN_NAMES as GIVEN_NAMES
from casewatch.llm.names import LIST_OF, find_names
from casewatch.llm.scratch import written

PATTERNS = {
    "email": r"(?:(?<![\w.+-])|(?<=\d)(?!\d))[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\b(?:ghp_|sk-)[A-Za-z0-9]{20,}\b",
    "secret": r"(?<=token = \")\w{16,}|(?<=token=)\w{8,}|(?<=password=)[^\s\"']{6,}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<!\d)(?:\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}|\d{13,19})(?!\d)",
    "social": r"(?<![\w-])(?:(?!000|666)\d{3}(?P<dash>[ -])(?!00)\d\d(?P=dash)(?!0000)\d{4}|[12] ?\d\d ?\d\d ?\d[\dAB] ?\d{3} ?\d{3} ?\d\d|[XYZ\d]\d{7}-?[A-Z]|[A-CEGHJ-PR-TW-Z]{2} ?\d\d ?\d\d ?\d\d ?[A-D])(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\(0\))?(?:[ ./-]?\d{2,4}){3,5}(?!\d)"
             r"|(?<![\w+.,-])(?:(?:1[ .-])?[2-9]\d\d(?P<dot>[ .-])\d{3}(?P=dot)\d{4}|\(0\d{1,4}\)[ -]?\d{2,5}(?:[ -]?\d{2,5}){1,3}"
             r"|0[1-9]\d{0,3}[ /-]{1,3}\d{5,8}|0[1-9]\d{0,3}[ /]\d{2,4}(?:[ -]\d{2,5}){1,3}|0[1-9](?:[ .-]\d\d){4}"
             r"|[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3}))(?![\w-]|[.,]\d)"
             r"|(?:(?<=[Tt]el)|(?<=[Tt]el[.:])|(?<=[Tt]el[.:] )|(?<=[Tt]el\.: )|(?<=[Pp]hone )|(?<=[Pp]hone: )|(?<=[Mm]obile )|(?<=[Mm]obile: )|(?<=[Cc]all )"
             r"|(?<=[Tt]elefon )|(?<=[Tt]elefon: )|(?<=[Tt]éléphone )|(?<=[Tt]eléfono ))\d[\d /.-]{5,16}\d(?!\w)",
}
# No entity starts behind a letter, unless with a digit: most places in a text are passed over at once.
_GUARD = r"(?<![^\W\d_](?=\D))"
# All but addresses of mail start with a digit, a sign, a capital or a known prefix.
_ENTITY = re.compile(_GUARD + f"(?:{PATTERNS['email']}|(?=[\\d+(A-Z]|ghp_|sk-|(?<=[=\"]))(?:"
                     + "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "email") + "))")
_EACH = {kind: re.compile(_GUARD + f"(?:{pattern})") for kind, pattern in PATTERNS.items()}

PERMUTED = ("given", "initial")
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
              "абвгдежзийклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЭЮЯ",
              "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")


def find_entities(text: str) -> list[dict]:
    """Entities in order, as ``start, stop, kind, value``; each word of a name is one, so parts stay linked."""
    found, at = [], 0
    while m := _ENTITY.search(text, at):
        at = m.start() + 1
        for kind, pattern in _EACH.items():
            if (own := pattern.match(text, m.start())) and (value := _checked(kind, own[0])):
                at = m.start() + len(value)
                found.append({"start": m.start(), "stop": at, "kind": kind, "value": value})
                break
    ends = [e["stop"] for e in found]
    for start, stop in find_names(text):
        k = bisect_right(ends, start)
        if k == len(ends) or found[k]["start"] >= stop:
            value = text[start:stop]
            found.append({"start": start, "stop": stop, "value": value,
                          "kind": "given" if value in LIST_OF else "family" if len(value) > 1 else "initial"})
    return sorted(found, key=lambda e: e["start"])


def _checked(kind: str, value: str) -> str:
    """The part of a candidate whose check digits are right; nothing if there is none."""
    plain = re.sub("[ -]", "", value)
    if kind == "iban":
        while value and _iban_digits(value) != re.sub(" ", "", value)[2:4]:
            value = value.rpartition(" ")[0]
        return value if len(value) > 14 else ""
    if kind == "card" and len(plain) != 16:
        return value if _check_digit(plain[:-1]) == plain[-1] else ""
    if kind == "social" and (digit := _social_check(plain)) is not None:
        return value if plain.endswith(digit) else ""
    return value


def _iban_digits(value: str) -> str:
    plain = re.sub(" ", "", value)
    return f"{98 - int(''.join(str(int(c, 36)) for c in plain[4:] + plain[:2] + '00')) % 97:02d}"


def _social_check(plain: str) -> str | None:
    """The check characters that end a French or Spanish number; others have none."""
    if len(plain) == 15:
        return f"{97 - int(plain[:13].replace('2A', '19').replace('2B', '18')) % 97:02d}" if plain[:13].replace(
            "2A", "19").replace("2B", "18").isdigit() else "-"
    if len(plain) == 9 and plain[-1].isalpha() and plain[1:8].isdigit():
        return "TRWAGMYFPDXBNJZSQVHLCKE"[int(plain[:-1].translate(str.maketrans("XYZ", "012"))) % 23]
    return None


def _check_digit(digits: str) -> str:
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _like(char: str) -> str:
    """What may replace a character: its own alphabet, Latin for other letters, else only itself."""
    return next((a for a in _ALPHABETS if char in a), _ALPHABETS[1] if char.isalpha() else char)


def draw_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The surrogate of one entity; other attempts give other ones.

    Given names and initials are permuted within their list, so they need no second attempt.
    """
    if kind in PERMUTED:
        own = LIST_OF[value] if kind == "given" else next((a for a in _ALPHABETS if value in a), value)
        ranked = sorted(own, key=lambda n: hmac.digest(key, n.encode(), "sha256"))
        return ranked[(ranked.index(value) + 1) % len(ranked)]
    seed = hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode("utf-8", "replace"), "sha256")
    stream = iter(hashlib.shake_256(seed).digest(2 * len(value) + 32))

    def pick(symbols: str) -> str:
        return symbols[(next(stream) << 8 | next(stream)) % len(symbols)]

    if kind == "address":  # of the range for private networks
        return "10." + ".".join(str((next(stream) << 8 | next(stream)) % 256) for _ in range(3))
    if kind == "family":  # there are fewer short words than short names in a large corpus
        value = value.ljust(6, value[-1])
    fixed = {"card": 1, "key": 4, "iban": 4, "social": 1}.get(kind, 0)
    if kind == "phone" and value.startswith("+"):
        fixed = re.match(r"\+\d{1,3}", value).end()
    if kind == "email":  # the host moves to a domain reserved for examples
        name, host = value.split("@", 1)
        value, tail = f"{name}@{host.split('.')[0]}", ".example.com"
    else:
        tail = ""
    symbols = "0123456789abcdef" if kind == "secret" and re.fullmatch("[0-9a-f]+", value) else None
    drawn = "".join(c if k < fixed else pick(symbols or _like(c)) for k, c in enumerate(value))
    if kind == "card":
        digits = re.sub(r"\D", "", drawn)
        drawn = drawn[:-1] + _check_digit(digits[:-1])
    elif kind == "iban":
        drawn = drawn[:2] + _iban_digits(drawn) + drawn[4:]
    elif kind == "social" and (digit := _social_check(re.sub("[ -]", "", drawn))):
        places = [k for k, c in enumerate(drawn) if c not in " -"][-len(digit):]
        drawn = "".join(digit[places.index(k)] if k in places else c for k, c in enumerate(drawn))
    return drawn + tail


def _draw(key: bytes, kind: Column, value: Column, attempt: int) -> Column:
    @F.arrow_udf("string")
    def draw(kinds: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array([draw_surrogate(key, k, v, attempt)
                         for k, v in zip(kinds.to_pylist(), values.to_pylist(), strict=True)], pa.string())

    return draw(kind, value)


def surrogate_table(entities: DataFrame, key: bytes) -> DataFrame:
    """One distinct surrogate per distinct ``kind, value``: ``kind, value, surrogate``.

    A drawn value goes to the entity that sorts first; it is drawn anew for the
    others, and wherever it is itself an entity of the corpus.  Short formats can
    have fewer values than entities: after 40 rounds the rest raises an error.
    """
    distinct = written(entities.select("kind", "value").distinct(), "entities")
    permuted = F.col("kind").isin(*PERMUTED)
    given = distinct.filter(permuted)
    done = written(given.withColumn("surrogate", _draw(key, F.col("kind"), F.col("value"), 0)), "surrogates")
    open_ones = distinct.filter(~permuted)
    for attempt in range(40):
        drawn = open_ones.withColumn("surrogate", _draw(key, F.col("kind"), F.col("value"), attempt))
        drawn = written(drawn, "draws")
        taken = distinct.select("kind", F.col("value").alias("surrogate")).union(done.select("kind", "surrogate"))
        first = (drawn.join(taken, ["kind", "surrogate"], "left_anti")
                 .groupBy("kind", "surrogate").agg(F.min("value").alias("value")))
        done = written(done.unionByName(first), "surrogates")
        open_ones = drawn.join(first, ["kind", "value"], "left_anti").select("kind", "value")
        open_ones = written(open_ones, "undrawn")
        if open_ones.isEmpty():
            return done
    raise ValueError("more entities of one format than it has values")


def replace_entities(docs: DataFrame, key: bytes, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id, text, n_entities, entities``.

    ``entities`` has the kind and the range of each one in the original text, and
    its surrogate, never its value.  Null texts become empty.  Rows that share an
    id must share their text; in rows without id entities are blotted out by ``*``.
    """

    @F.arrow_udf("array<struct<start: int, stop: int, kind: string, value: string>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_entities(t.as_py() or "") for t in texts], pa.list_(pa.struct(
            [("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string()), ("value", pa.string())])))

    @F.arrow_udf("string")
    def swap(texts: pa.Array, found: pa.Array) -> pa.Array:
        changed = []
        for value, own in zip(texts, found, strict=True):
            whole, parts, at = value.as_py() or "", [], 0
            own = own.as_py()
            if own is None:
                own = [e | {"surrogate": "*" * len(e["value"])} for e in find_entities(whole)]
            for entity in own:
                parts += whole[at:entity["start"]], entity["surrogate"]
                at = entity["stop"]
            changed.append("".join([*parts, whole[at:]]))
        return pa.array(changed, pa.string())

    mentions = written(docs.filter(F.col(doc_id).isNotNull())
                       .select(F.col(doc_id).alias("doc_id"), F.explode(find(text)).alias("entity"))
                       .select("doc_id", "entity.*"), "mentions")
    table = surrogate_table(mentions, key)
    entities = (mentions.join(table, ["kind", "value"]).groupBy("doc_id")
                .agg(F.array_sort(F.collect_set(F.struct("start", "stop", "kind", "surrogate"))).alias("entities")))
    none = F.when(F.col("doc_id").isNotNull(), F.array().cast(entities.schema["entities"].dataType))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return (rows.join(entities, "doc_id", "left").withColumn("entities", F.coalesce("entities", none))
            .select("doc_id", swap("text", "entities").alias("text"),
                    F.coalesce(F.size("entities"), F.lit(0)).cast("long").alias("n_entities"), "entities"))
